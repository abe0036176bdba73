"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from starlens.session import create_local_df

SYLLABLES = "ba de ki lo mu ne pa ri so tu vé wö".split()
COMMON_WORDS = "the of and to a in is that".split()

# Column names that collide with the operators' temporary columns or need special quoting.
CONFLICTING_COLUMNS = (
    "document",
    "_work0",
    "_WORK1",
    "_salt",
    "count",
    "range",
    "key",
    "a.b",
    "part",
)


def generate_text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "word"),
    (9005, "İß \0 😀 a\u00a0b\u2003c 漢字 \x1c\x85"),
    (9006, generate_text(9006, 40_000)),
    (9007, generate_text(9007)),
    (9007, generate_text(9007)),
    (9008, generate_text(9008)),
    (9008, generate_text(9009)),
    (None, generate_text(9007)),
    (None, generate_text(9010)),
    (None, None),
    (-(2**63), generate_text(9011)),
    (2**63 - 1, generate_text(9011)),
]


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame of `doc_id`, `text` and `CONFLICTING_COLUMNS`, each set to its own name."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(partitions)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_and_check_columns(df) -> list:
    """Collect the rows and assert that `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def sql_rows(query: str, **tables) -> list[tuple]:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(query).fetchall()
