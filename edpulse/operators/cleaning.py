"""Clean identifier columns and manually maintained lookup tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.columns import require_columns
from edpulse.functions.text import (
    decode,
    pad_patient_number,
    extract_patient_number,
    strip,
    visit_number,
)

# Cleaning rules by name. Inputs are already cast to string, so "utf8" is a no-op.
CLEANING_RULES: dict[str, Callable[[Column], Column]] = {
    "utf8": lambda text: text,
    "strip": strip,
    "upper": F.upper,
    "lower": F.lower,
    "zfill9": pad_patient_number,
    "ascii": decode,
}


def clean_columns(
    df: DataFrame, rules: Mapping[str, Sequence[str]], *, strict: bool = True
) -> DataFrame:
    """Apply each column's cleaning rules in the order given, preserving nulls.

    Unknown rules raise ``ValueError``. Missing columns raise an error if ``strict`` and are skipped otherwise.
    """
    unknown_rules = {
        rule for rule_names in rules.values() for rule in rule_names
    } - CLEANING_RULES.keys()
    if unknown_rules:
        raise ValueError(
            f"unknown rules {sorted(unknown_rules)}; choose from {list(CLEANING_RULES)}"
        )
    if strict:
        require_columns(df, rules)
    return df.withColumns(
        {
            name: _apply_rules(name, rules[name])
            for name in df.columns
            if rules.get(name)
        }
    )


def _apply_rules(column_name: str, rule_names: Sequence[str]) -> Column:
    value = F.col(column_name).cast("string")
    for rule in rule_names:
        value = CLEANING_RULES[rule](value)
    return value


def strip_text_columns(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every string column."""
    return df.withColumns(
        {name: strip(name) for name, data_type in df.dtypes if data_type == "string"}
    )


def split_visit_key(df: DataFrame, key: str = "ippdate") -> DataFrame:
    """Split the visit key into the unpadded patient number ``ipp_ippdate`` and the integer ``visit_idx``."""
    return df.withColumns(
        {"ipp_ippdate": extract_patient_number(key), "visit_idx": visit_number(key)}
    )
