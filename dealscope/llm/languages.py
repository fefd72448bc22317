"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the characters of its texts,
fitted on a bounded sample of labelled documents.  A text's language is the one whose
model needs the fewest nats per character for the whole text.  The n-grams of all
languages are kept together in sorted arrays of hashes, with one column of log
probabilities per language, so that a text is looked up once and not once per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.words import mix, text_slices
from dealscope.session import ship_package

ORDER = 4
UNKNOWN = "und"
PIECE = 10_000
# Numbers of characters for which rejection limits are set, and the share of calibration
# texts of each length that may exceed them.
LENGTHS = np.array([6, 12, 25, 50, 100, 200, 400, 800, 1_600])
REJECTED_SHARE = 0.001
_BASE = 0x9E3779B97F4A7C15
_SPACE = 32


@dataclass
class Grams:
    """N-grams of one length: sorted hashes; per language, log probability of the last
    character after the others, and log weight of falling back when the n-gram is a
    context that was never followed by a character."""

    keys: np.ndarray
    log_probability: np.ndarray
    log_fallback: np.ndarray


@dataclass
class LanguageModel:
    """``floor`` is the log probability of a character never seen in training.  A text is
    rejected if its cross-entropy exceeds the language's ``typical`` one by more than the
    limit for its length; ``limits`` has those for ``LENGTHS``.
    ``sharpness`` turns differences in cross-entropy into a calibrated score."""

    languages: list[str]
    grams: list[Grams]
    floor: np.ndarray
    typical: np.ndarray = field(default_factory=lambda: np.zeros(0))
    limits: np.ndarray = field(default_factory=lambda: np.zeros(len(LENGTHS)))
    sharpness: float = 100.0


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of the texts, each run of other characters being one space,
    and where each text's letters start.  Every text begins and ends with a space."""
    lowered = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, lowered)])
    is_letter = _letter_table()[codes]
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    kept[bounds[:-1]] = True
    return np.where(is_letter, codes, _SPACE)[kept].astype(np.uint64), np.append(0, np.cumsum(kept))[bounds]


_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.array([chr(code).isalpha() for code in range(0x110000)]))
    return _LETTERS[0]


def _gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ORDER, the hash of the n characters that end at each position.

    Position i of the n-th array is only meaningful from i = n - 1 on.
    """
    values, hashes = mix(codes + np.uint64(1)), []
    total = np.zeros(len(codes), np.uint64)
    for n in range(ORDER):
        total[n:] += values[: len(codes) - n] * np.uint64(pow(_BASE, n, 1 << 64))
        hashes.append(total.copy())
    return hashes


def _fit_language(texts: list[str]) -> list[pd.DataFrame]:
    """Per n-gram length: key, key of the context (all but the last character), key of the
    suffix (all but the first), probability before interpolation, fallback weight."""
    codes, bounds = letters(texts)
    hashes = _gram_hashes(codes)
    depth = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    tables, longer = [], None
    for n in range(ORDER, 0, -1):
        # The longest n-grams are counted; shorter ones by how many characters precede them.
        at = np.flatnonzero(depth >= n - 1) if longer is None else longer[depth[longer] >= n - 1]
        keys, first, counts = np.unique(hashes[n - 1][at], return_index=True, return_counts=True)
        at = longer = at[first]
        context = hashes[n - 2][at - 1] if n > 1 else np.zeros(len(at), np.uint64)
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        table = pd.DataFrame({"key": keys, "context": context, "suffix": hashes[n - 2][at] if n > 1 else keys, "count": counts})
        by_context = table.groupby("context")["count"]
        total = by_context.transform("sum")
        table["own"] = (table["count"] - discount) / total
        table["fallback"] = discount * by_context.transform("size") / total
        tables.append(table.drop(columns="count"))
    return tables[::-1]


def fit(labelled: DataFrame, language_column: str, text_column: str, sample_chars: int = 1_000_000) -> LanguageModel:
    """Fit a model per language on about ``sample_chars`` characters of its distinct texts.

    Texts are cut into pieces of ``PIECE`` characters, which are drawn in the order of a hash
    until there are enough, so a rerun draws the same ones and every language has some.  A
    third of them is kept from the counts and calibrates the rejection limits and the score.
    Rows without language or text are left out.  The driver and each task hold one
    sample's n-grams per language, a size that ``sample_chars`` bounds.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE))
    pieces = rows.select("language", "text", F.explode(starts).alias("start")).select(
        "language", F.when(F.length("text") <= PIECE, F.col("text")).otherwise(F.substring("text", F.col("start"), F.lit(PIECE))).alias("text")
    )
    # The n-th level holds the hashes between two powers of 2 ** (1 / 8), smaller ones on higher
    # levels: taking one level more adds a tenth to the sample, however many texts there are.
    hashed = pieces.withColumn("hash", F.xxhash64("text"))
    level = F.floor(-8 * F.log2((F.pmod("hash", F.lit(1 << 53)) + 1) / F.lit(float(1 << 53))))
    levelled = hashed.withColumn("level", level)
    distinct = levelled.groupBy("language", "hash").agg(F.first("level").alias("level"), F.max(F.length("text")).alias("chars"))
    least: dict[str, int] = {}
    drawn: dict[str, int] = {}
    for row in sorted(distinct.groupBy("language", "level").agg(F.sum("chars").alias("chars")).collect(), key=lambda row: -row.level):
        if drawn.get(row.language, 0) < sample_chars:
            least[row.language] = row.level
            drawn[row.language] = drawn.get(row.language, 0) + row.chars
    if not least:
        return LanguageModel([], [], np.zeros(0))
    lowest = F.create_map(*[F.lit(v) for pair in least.items() for v in pair])
    sample = levelled.where(F.col("level") >= lowest[F.col("language")]).groupBy("language", "hash").agg(F.first("text").alias("text"))
    sample = sample.select("language", "text", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3)) == 0).alias("calibrates"))
    found = sample.groupBy("language").applyInArrow(_fit_group, "language string, n int, grams binary, held binary").toPandas()
    if found.empty:
        return LanguageModel([], [], np.zeros(0))
    languages = sorted(found["language"].unique())
    tables = [[_frame(row) for row in found[found.n == n].sort_values("language").grams] for n in range(1, ORDER + 1)]
    model = _merge(languages, tables)
    held = [_frame(row) for row in found[found.n == 1].sort_values("language").held]
    _calibrate(model, [list(table["text"]) for table in held])
    return model


def _fit_group(group: pa.Table) -> pa.Table:
    language, texts = group["language"][0], group["text"].to_pylist()
    held = [text for text, calibrates in zip(texts, group["calibrates"].to_pylist()) if calibrates]
    used = [text for text, calibrates in zip(texts, group["calibrates"].to_pylist()) if not calibrates]
    if not held or not used:
        whole = " ".join(texts)
        used, held = [whole[: len(whole) * 2 // 3]], [whole[len(whole) * 2 // 3 :]]
    tables = _fit_language(used)
    return pa.table(
        {
            "language": pa.array([language.as_py()] * len(tables)),
            "n": pa.array(range(1, len(tables) + 1), pa.int32()),
            "grams": pa.array([_packed(table) for table in tables], pa.binary()),
            "held": pa.array([_packed(pd.DataFrame({"text": held})), *[None] * (len(tables) - 1)], pa.binary()),
        }
    )


def _packed(table: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    arrow = pa.Table.from_pandas(table, preserve_index=False)
    with pa.ipc.new_stream(sink, arrow.schema) as writer:
        writer.write_table(arrow)
    return sink.getvalue().to_pybytes()


def _frame(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_all().to_pandas()


def _merge(languages: list[str], tables: list[list[pd.DataFrame]]) -> LanguageModel:
    """One table per n-gram length with every language's interpolated probabilities."""
    floor = np.array([1 / (2 * len(table) + 1) for table in tables[0]])
    grams: list[Grams] = []
    lower_keys, lower = np.zeros(0, np.uint64), np.zeros((0, len(languages)))
    for n, own in enumerate(tables):
        every = pd.concat([table[["key", "context", "suffix"]] for table in own]).drop_duplicates("key").sort_values("key")
        keys = every["key"].to_numpy()
        shorter = _rows(lower_keys, every["suffix"].to_numpy(), lower, floor) if n else np.tile(floor, (len(keys), 1))
        probability = np.empty((len(keys), len(languages)))
        for i, table in enumerate(own):
            weights = table.drop_duplicates("context").set_index("context")["fallback"]
            fallback = weights.reindex(every["context"]).fillna(1.0).to_numpy()
            probability[:, i] = fallback * shorter[:, i]
            probability[np.searchsorted(keys, table["key"].to_numpy()), i] += table["own"].to_numpy()
            if n:
                at = np.searchsorted(lower_keys, weights.index.to_numpy())
                at = np.minimum(at, len(lower_keys) - 1)
                known = lower_keys[at] == weights.index.to_numpy()
                grams[-1].log_fallback[at[known], i] = np.log(weights.to_numpy()[known])
        grams.append(Grams(keys, np.log(probability).astype(np.float32), np.zeros((len(keys), len(languages)), np.float32)))
        lower_keys, lower = keys, probability
    return LanguageModel(languages, grams, np.log(floor))


def _rows(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, default: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], default)


def cross_entropies(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of each text under each language, and the texts' letter counts."""
    if not texts:
        return np.zeros((0, len(model.languages))), np.zeros(0, np.int64)
    codes, bounds = letters(texts)
    totals = np.add.reduceat(character_costs(codes, bounds, model), bounds[:-1], axis=0, dtype=np.float64)
    counts = np.add.reduceat(codes != _SPACE, bounds[:-1], dtype=np.int64)
    return totals / np.maximum(np.diff(bounds) - 1, 1)[:, None], counts


def character_costs(codes: np.ndarray, bounds: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Nats of every character after those before it, one column per language.

    The longest known n-gram gives the probability; each longer context that is known
    adds its weight for falling back.
    """
    hashes = _gram_hashes(codes)
    depth = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    cost = np.zeros((len(codes), len(model.languages)), np.float32)
    left = np.flatnonzero(depth > 0)  # the space before a text is given
    for n in range(ORDER, 0, -1):
        grams = model.grams[n - 1]
        whole = depth[left] >= n - 1
        keys = hashes[n - 1][left]
        at = np.minimum(np.searchsorted(grams.keys, keys), len(grams.keys) - 1)
        known = whole & (grams.keys[at] == keys)
        cost[left[known]] -= grams.log_probability[at[known]]
        left, whole = left[~known], whole[~known]
        if n > 1:
            context = model.grams[n - 2]
            keys = hashes[n - 2][left - 1]
            at = np.minimum(np.searchsorted(context.keys, keys), len(context.keys) - 1)
            known = whole & (context.keys[at] == keys)
            cost[left[known]] -= context.log_fallback[at[known]]
    cost[left] -= model.floor.astype(np.float32)
    return cost


def _calibrate(model: LanguageModel, held: list[list[str]]) -> None:
    """Set the rejection limits, and the sharpness at which the scores of the right
    languages are most likely."""
    entropies, labels = [], []
    model.typical = np.zeros(len(held))
    for i, texts in enumerate(held):
        entropy, sizes = cross_entropies(texts, model)
        entropy, sizes = entropy[sizes > 0], sizes[sizes > 0]
        if len(sizes):
            model.typical[i] = np.average(entropy[:, i], weights=sizes)
        entropies.append(entropy)
        labels += [i] * len(sizes)
    if labels:
        entropy, label = np.concatenate(entropies), np.array(labels)
        model.limits = np.array([_limit(model, held, length) for length in LENGTHS.tolist()])
        likelihood = {s: np.log(_scores(entropy, s)[np.arange(len(label)), label] + 1e-12).sum() for s in (1, 3, 10, 30, 100, 300)}
        model.sharpness = max(likelihood, key=likelihood.get)


def _limit(model: LanguageModel, held: list[list[str]], length: int, most: int = 400) -> float:
    """The excess that only ``REJECTED_SHARE`` of the calibration texts cut to ``length`` have."""
    cuts = []
    for texts in held:
        own = [text[at : at + length] for text in texts for at in range(0, max(1, len(text) - length + 1), length)]
        cuts += own[:: -(-len(own) // most)]
    entropy, sizes = cross_entropies(cuts, model)
    excess = _excess(entropy, model)[sizes > 0]
    return max(0.0, float(np.quantile(excess, 1 - REJECTED_SHARE))) if len(excess) else 0.0


def _excess(entropy: np.ndarray, model: LanguageModel) -> np.ndarray:
    best = entropy.argmin(axis=1)
    return entropy[np.arange(len(best)), best] - model.typical[best]


def _limits(sizes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Limits for any numbers of letters; below the smallest length they grow as it shrinks."""
    sizes = np.maximum(sizes, 1)
    return np.interp(np.log(sizes), np.log(LENGTHS), model.limits) * np.maximum(1, LENGTHS[0] / sizes)


def _scores(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``language``, ``score`` (0 to 1) and ``rejected``.

    The language is the best fitting one even where the text is rejected for fitting none
    well.  A null text or one without letters is ``und`` with score 0 and rejected, and so
    is every text if the model has no languages.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, language string, score double, rejected boolean"
    return rows.mapInArrow(lambda batches: _identify(batches, shared.value), schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text fits one of the model's languages."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: _keep(batches, shared.value, text_column), docs.schema)


def _keep(batches: Iterator[pa.RecordBatch], model: LanguageModel, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column(text_column), 1_000_000):
            _, _, rejected = best_language(texts.to_pylist(), model)
            yield batch.slice(at, len(texts)).filter(pa.array(~rejected))


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column("_text"), 1_000_000):
            found, score, rejected = best_language(texts.to_pylist(), model)
            ids = batch.column(0).slice(at, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found), pa.array(score), pa.array(rejected)], [batch.schema.names[0], "language", "score", "rejected"])


def best_language(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    entropy, sizes = cross_entropies(texts, model)
    best = entropy.argmin(axis=1)
    rows = np.arange(len(texts))
    has_letters = sizes > 0
    score = np.where(has_letters, _scores(entropy, model.sharpness)[rows, best], 0.0)
    languages = [model.languages[i] if known else UNKNOWN for i, known in zip(best.tolist(), has_letters.tolist())]
    return languages, score, ~has_letters | (_excess(entropy, model) > _limits(sizes, model))
