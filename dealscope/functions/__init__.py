"""Column functions: cleaning, URL building, amount parsing and label pairing."""

from dealscope.functions.text import (
    clean_county,
    clean_label,
    clean_text,
    first_token,
    match_key,
    parse_amount,
    percent_suffix,
    repair_map_link,
    section_urls,
    strip,
    zip_clean,
    zip_to_map,
)

__all__ = [
    "clean_county",
    "clean_label",
    "clean_text",
    "first_token",
    "match_key",
    "parse_amount",
    "percent_suffix",
    "repair_map_link",
    "section_urls",
    "strip",
    "zip_clean",
    "zip_to_map",
]
