"""Column functions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from dealscope import functions as fn


def one_col(spark, values, fn_, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn_(F.col("x"))).collect()]


def test_clean_county(spark):
    got = one_col(spark, ["Pine County", "County Line County", " pine county ", None, "Oak", "\tElm County\n"], fn.clean_county)
    assert got == ["Pine", "Line", " pine county ", None, "Oak", "Elm"]


def test_zip_clean(spark):
    got = one_col(spark, ["734", "00734", "12345", "", "12a", None, "123456", "734\n"], fn.zip_clean)
    assert got == ["00734", "00734", "12345", "", "12a", None, "123456", "734\n"]


def test_repair_map_link(spark):
    links = [
        "dir/5+Oak+St+#12+Port+Town",
        "a#b+c#d+e",
        "a+b",
        "a#top",
        "a#b#c+d",
        "",
        None,
    ]
    got = one_col(spark, links, fn.repair_map_link)
    assert got == ["dir/5+Oak+St+Port+Town", "ac", "a+b", None, None, "", None]


def test_parse_amount(spark):
    got = one_col(
        spark,
        ["\n $52,300 ", "12.5", "2,000,000+", "n/a", "", "-7", "+8", "99999999999999999999", None, " 3,475 "],
        fn.parse_amount,
    )
    assert got == [52300, None, None, None, None, -7, 8, None, None, 3475]


def test_clean_label(spark):
    got = one_col(spark, ["- 1 Bedroom Home or Apart...", "1-Bedroom", " x. ", None], fn.clean_label)
    assert got == ["1 Bedroom Home or Apart", "1Bedroom", "x", None]


def test_match_key(spark):
    got = one_col(spark, ["New York (1,204)", "  Ärzte Land  (3)", "No count", "(x)", None], fn.match_key)
    assert got == ["new york", "ärzte land", "no count", "", None]


def test_first_token(spark):
    got = one_col(spark, ["3,410 (estimate)", " 3,410", "3,410", "", None], fn.first_token)
    assert got == ["3,410", "", "3,410", "", None]


def test_percent_suffix(spark):
    assert one_col(spark, ["4.1", None, ""], fn.percent_suffix) == ["4.1%", None, "%"]


def test_section_urls(spark):
    df = spark.createDataFrame(
        [("https://example.com/zip-code/fl/1",), ("https://example.com/city/fl",), ("a/zip-code/b/zip-code/c",)], "u string"
    )
    economy, housing = fn.section_urls(F.col("u"))
    got = [tuple(r) for r in df.select(economy, housing).collect()]
    assert got == [
        ("https://example.com/economy/zip-code/fl/1", "https://example.com/housing/zip-code/fl/1"),
        (None, None),
        ("a/economy/zip-code/b/", "a/housing/zip-code/b/"),
    ]


def test_zip_to_map_last_repeat_wins_and_stops_at_shorter(spark):
    df = spark.createDataFrame(
        [(["a", "b", "a", "c"], ["1", "2", "3"]), ([], ["1"]), (["x", None, "x"], ["1", "2", "3"])],
        "k array<string>, v array<string>",
    )
    got = [r[0] for r in df.select(fn.zip_to_map("k", "v")).collect()]
    assert got == [{"a": "3", "b": "2"}, {}, {"x": "3"}]


def test_strip_handles_unicode_space(spark):
    assert one_col(spark, ["  a b\t\n", "x"], fn.strip) == ["a b", "x"]
