"""Test corpora and helpers. All text is synthetic."""

import random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "~ ~~ a~b",
    "It's 42 o'clock,  isn't it?\r\n\r\nYes.   ",
    "ΟΔΥΣΣΕΥΣ İstanbul straße e\u0301te\u0301 \u0301a",
    "漢字かな交じり文\u3000\U0001f600\U0001f469\u200d\U0001f4bb\u00a0end",
    "\x00\x1c\ufeff <|endoftext|> \x85\u2028",
    "a" * 5_000,
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds produce few words in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouklmnprst", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def edited(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(words)
    for i in range(n_edits):
        pos = rng.randrange(len(result))
        new_word = f"new{seed}x{i}"
        result[pos : pos + 1] = rng.choice([[new_word], [new_word, result[pos]], []])
    return result


def read_sample_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    arrow_table = pq.read_table(
        f"{source_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with the operators' internal columns."""
    extra_cols = {
        "row",
        "_salt",
        "row_key",
        "number",
        "count",
        "dotted.name",
        *names,
    } - set(df.columns)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in sorted(extra_cols)))
