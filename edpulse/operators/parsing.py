"""Parse raw journal lines into event columns.

A typical line is ``yyyyMMddHHmm<user>@<workstation> <action> [<visit key>] <code>:<payload>[::<state>]``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.columns import any_of, require_columns, without_pushdown
from edpulse.functions.months import Months, month_keys
from edpulse.functions.text import decode

PARSED_FIELDS = (
    "dt",
    "user_id",
    "post_id",
    "action",
    "ippdate",
    "ipp",
    "visit_id",
    "detail",
    "action_code",
    "action_detail",
    "etat",
)
LINE_FIELDS = tuple(name for name in PARSED_FIELDS if name != "detail")
EVENT_FIELDS = ("dt", "ippdate", "action_code", "action_detail")


def _second_token_sql(column: str, separator: str) -> str:
    first_two = f"substring_index({column}, '{separator}', 2)"
    return f"CASE WHEN contains({column}, '{separator}') THEN substring_index({first_two}, '{separator}', -1) END"


# The line grammar. Each stage derives columns from those of earlier stages; missing tokens are null.
_PARSE_STAGES = (
    {
        "_words": "split(_decoded, ' ', 4)",
        "_stamp": r"CASE WHEN left(libelle, 12) RLIKE r'\A(?!0000)[0-9]{12}' THEN bigint(left(libelle, 12)) END",
    },
    {
        "dt": """try_make_timestamp_ntz(_stamp div 100000000, _stamp div 1000000 % 100, _stamp div 10000 % 100,
                                        _stamp div 100 % 100, _stamp % 100, 0)""",
        "_header": "_words[0]",
        "_verb": "get(_words, 1)",
        "_third": "get(_words, 2)",
        "_tail": "get(_words, 3)",
    },
    {
        "user_id": "substr(substring_index(_header, '@', 1), 13)",
        "post_id": _second_token_sql("_header", "@"),
        # A login is followed by a session count, which looks like a visit key.
        "ippdate": "CASE WHEN left(_third, 1) BETWEEN '0' AND '9' AND _verb != 'LOGIN' THEN _third END",
        # A cache report is a file path with the 11-character action appended without a separator.
        "_is_cache": "contains(_verb, 'INFOS_CACHE')",
    },
    {
        "ipp": "substring_index(ippdate, '-', 1)",
        "visit_id": _second_token_sql("ippdate", "-"),
        "action": "if(_is_cache, right(_verb, 11), _verb)",
        "_text": """CASE WHEN _is_cache
                         THEN substr(_decoded, length(_header) + 2, length(_decoded) - length(_header) - 12)
                         WHEN ippdate IS NOT NULL THEN _tail
                         WHEN _third IS NOT NULL THEN concat_ws(' ', _third, _tail) END""",
    },
    {"detail": "substring_index(_text, '::', 1)"},
    {
        "etat": "if(_text != detail, trim(LEADING ':' FROM substr(_text, length(detail) + 1)), '')",
        # These four actions have free-text payloads with no action code.
        "_cut": """CASE WHEN action IN ('LOGIN', 'MediQual', 'INFOS_CACHE', 'ENR_CONSIGNE') THEN 0
                        WHEN contains(detail, ':') THEN instr(detail, ':')
                        WHEN detail RLIKE '_[A-Z]?[0-9]{3,4}' THEN instr(detail, '_')
                        ELSE 0 END""",
    },
    {
        "action_code": "CASE WHEN _cut > 0 THEN left(detail, _cut - 1) END",
        "action_detail": "substr(detail, _cut + 1)",
    },
)

# After decoding, the only whitespace is plain spaces, and the action code is the only key that can contain any.
_NORMALIZED_KEYS = {
    "user_id": "upper(user_id)",
    "post_id": "upper(post_id)",
    "action": "upper(action)",
    "action_code": "upper(trim(action_code))",
}

_STRICT_TIME_CHECK = {
    "dt": "coalesce(dt, raise_error(concat('invalid log time in journal record ', norec)))"
}


def parse_lines(
    journal: DataFrame,
    *,
    fields: Sequence[str] = PARSED_FIELDS,
    keep_raw: bool = False,
    normalize_keys: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse ``libelle`` into ``fields``, preserving all rows and all other columns.

    ``normalize_keys`` trims and upper-cases user, workstation, action and code after the case-sensitive
    parsing. An invalid log time gives a null ``dt``, or fails the job if ``strict`` is set.
    """
    require_columns(journal, ["libelle"])
    stages = list(_PARSE_STAGES)
    if normalize_keys:
        stages.append(_NORMALIZED_KEYS)
    if strict:
        stages.append(_STRICT_TIME_CHECK)
    parsed = journal.withColumn("_decoded", decode("libelle"))
    for stage in stages:
        parsed = parsed.withColumns({name: F.expr(sql) for name, sql in stage.items()})
    passthrough_columns = [
        name for name in journal.columns if keep_raw or name != "libelle"
    ]
    # Block predicate pushdown, which would inline the parsing expressions into every downstream filter
    # and parse each line several times.
    return parsed.select(*passthrough_columns, without_pushdown(fields))


def parse_timestamped_lines(
    journal: DataFrame, fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Return the parsed rows that have a valid log time, with normalised keys. Duplicates are kept."""
    fields = ["dt", *(name for name in fields if name != "dt")]
    return parse_lines(journal, fields=fields, normalize_keys=True).filter(
        "dt IS NOT NULL"
    )


def deduplicate_raw_rows(journal: DataFrame) -> DataFrame:
    """Drop exact duplicate raw rows. Different lines that share a record number are all kept."""
    return journal.select("norec", "libelle").distinct()


def with_line_hash(journal: DataFrame) -> DataFrame:
    """Return raw rows with a 64-bit ``line_hash`` to distinguish lines sharing a record number without their text."""
    return journal.select("norec", "libelle", F.xxhash64("libelle").alias("line_hash"))


def parse_distinct_lines(
    journal: DataFrame, fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Parse, normalise and deduplicate the raw rows that have a valid log time.

    Deduplication runs after parsing, so only the requested fields are shuffled, and only for lines that pass
    any downstream filter on those fields.
    """
    return (
        parse_timestamped_lines(with_line_hash(journal), fields)
        .distinct()
        .drop("line_hash")
    )


def parse_lines_with_codes(
    journal: DataFrame, codes: Sequence[str], fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse the lines whose action code is in ``codes``. Duplicates are kept to avoid a shuffle.

    Intended for jobs that compute minima, maxima or distinct values, which duplicates do not affect.
    """
    return parse_timestamped_lines(prefilter_by_codes(journal, codes), fields).filter(
        F.col("action_code").isin(*codes)
    )


def prefilter_by_codes(journal: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Drop well-formed result lines with other action codes from the raw journal, without parsing them."""
    codes_pattern = "|".join(map(re.escape, codes))
    other_code_pattern = (
        rf"\A[!-~]+ ENR_RESULTAT [0-9][!-~]* (?!{codes_pattern})[A-Z][A-Z0-9_ ]*:"
    )
    return journal.filter(~F.col("libelle").rlike(other_code_pattern))


def filter_by_log_month(journal: DataFrame, months: Months) -> DataFrame:
    """Keep the raw rows logged in one of ``months``. Other rows are still scanned, but not parsed."""
    keys = month_keys(months)
    if keys is None:
        return journal
    return journal.filter(
        any_of(F.col("libelle").startswith(key.replace("-", "")) for key in keys)
    )


def split_act_codes(lines: DataFrame, code_column: str = "action_code") -> DataFrame:
    """Reduce act codes to their base code: ``SUPP ACTES_A123`` becomes ``ACTES``.

    The state prefix is extracted to ``etacte`` and the act number to ``action_code_part``.
    """
    require_columns(lines, [code_column])

    def split_if_matches(pattern: str, separator: str):
        code = F.col(code_column)
        return F.when(code.rlike(pattern), F.split(code, separator, 2))

    state_parts = split_if_matches("[A-Z] ACTES", " ")
    lines = lines.withColumns(
        {"etacte": state_parts[0], code_column: F.coalesce(state_parts[1], code_column)}
    )
    code_parts = split_if_matches("_[a-zA-Z]?[0-9]{3,4}", "_")
    return lines.withColumns(
        {
            code_column: F.coalesce(code_parts[0], code_column),
            "action_code_part": code_parts[1],
        }
    )
