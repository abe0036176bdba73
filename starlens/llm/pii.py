"""Replace PII with realistic surrogates, using only built-in DataFrame functions.

An entity maps to the same surrogate regardless of where it appears or how it is formatted, distinct
entities map to distinct surrogates, and no surrogate is a real entity in the corpus. Surrogates are
derived from a secret key, without which they cannot be reversed by a dictionary attack.
"""

from __future__ import annotations

from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sequence,
    split,
    when,
    zip_with,
)

from starlens.llm.frames import document_key, join_findings
from starlens.llm.pii_entities import (
    normalize_entity,
    infer_gender,
    extract_type_prefix,
    classify_mention,
    mention_pattern,
)
from starlens.llm.pii_surrogates import (
    generate_candidate,
    apply_original_format,
    hmac_sha256,
)
from starlens.operators.lookups import MaterializedLookup
from starlens.sources.storage import spill

ENTITY_KEYS = ["kind", "entity"]

# After a collision, an entity retries with this many candidates per pass, at first in its own format.
RETRY_CANDIDATES = 16
FORMAT_PRESERVING_PASSES = 3


def replace_entities(docs_df: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII in `text`, adding `n_entities` (the number of mentions replaced) and `entity_kinds`.

    Covers person names, email and IP addresses, phone, card, account and social security numbers,
    and secrets. All other text is unchanged, as are null and empty values. Texts of any length are
    scanned in full, and duplicate rows are rewritten identically, with or without an id. Other
    columns pass through, and empty input produces empty output.

    The key can be recovered from query plans and the entities from the shared scratch directory, so
    protect both as strictly as the corpus itself.
    """
    return join_findings(
        docs_df,
        _build_edits(docs_df, secret_key),
        lambda edit: {
            "text": _apply_edits(edit),
            "n_entities": coalesce(array_size(edit["replacements"]), lit(0)),
            "entity_kinds": coalesce(edit["kinds"], array()),
        },
    )


def pseudonymise(docs_df: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII in `text` like `replace_entities`, but without adding any columns."""
    return join_findings(
        docs_df,
        _build_edits(docs_df, secret_key),
        lambda edit: {"text": _apply_edits(edit)},
    )


def find_mentions(docs_df: DataFrame) -> DataFrame:
    """Return one row per PII mention, with its `document` key and its index (`place`) in that text.

    Each mention has a `kind` and is split into a `prefix`, which is preserved, and the `rest`, which
    is normalized into `entity`.
    """
    text = col("text")
    mention = col("mention")
    kind = col("kind")
    matching_docs_df = docs_df.filter(regexp_like(text, mention_pattern()))
    with_pattern_df = matching_docs_df.select(
        document_key(), "text", mention_pattern(text).alias("pattern")
    )
    groups = [regexp_extract_all(text, col("pattern"), group) for group in (0, 1)]
    matches_df = with_pattern_df.select(
        "document", posexplode(arrays_zip(*groups)).alias("place", "both")
    )
    return (
        matches_df.selectExpr(
            "document", "place", "both.`0` AS mention", "both.`1` AS title"
        )
        .withColumns(
            {
                "kind": classify_mention(mention),
                "gender": infer_gender(mention, col("title")),
            }
        )
        .withColumn("prefix", extract_type_prefix(kind, mention))
        .withColumn("rest", expr("substr(mention, length(prefix) + 1)"))
        .withColumn("entity", normalize_entity(kind, col("rest")))
        .drop("mention", "title")
    )


def assign_surrogates(mentions_df: DataFrame, secret_key: str) -> DataFrame:
    """Return one row per `kind` and `entity` with a collision-free `surrogate`.

    Each pass assigns a candidate to the first entity that generated it, unless it is a real entity
    or already assigned. The remaining entities retry in the next pass. If a format has too few
    unused values, later passes widen it.
    """
    pending = MaterializedLookup(
        mentions_df.groupBy(*ENTITY_KEYS).agg(F.min("gender").alias("gender"))
    )
    real_entities_df = pending.rows.selectExpr("kind", "entity AS surrogate")
    assigned_df = pending.rows.selectExpr(*ENTITY_KEYS, "entity AS surrogate").limit(0)
    build_candidate = cache(
        lambda extra_width: generate_candidate(
            *map(col, (*ENTITY_KEYS, "gender", "seed")), extra_width
        )
    )
    for pass_index in count():
        surrogate = build_candidate(
            max(pass_index + 1 - FORMAT_PRESERVING_PASSES, 0)
        ).alias("surrogate")
        candidates_df = _seed_attempts(pending.rows, secret_key, pass_index).select(
            "kind", surrogate, "attempt", "entity"
        )
        resolved = MaterializedLookup(
            _resolve_collisions(
                candidates_df,
                real_entities_df.union(assigned_df.select("kind", "surrogate")),
            )
        )
        assigned_df = assigned_df.union(resolved.rows)
        if resolved.count == pending.count:
            return assigned_df
        pending = MaterializedLookup(
            pending.rows.join(resolved.hinted, ENTITY_KEYS, "anti")
        )


def _seed_attempts(
    entities_df: DataFrame, secret_key: str, pass_index: int
) -> DataFrame:
    """Explode each entity into its attempts for this pass, each with its own HMAC-derived `seed`."""
    attempts = sequence(lit(1), lit(RETRY_CANDIDATES if pass_index else 1))
    seed = hmac_sha256(
        secret_key, concat_ws(":", lit(pass_index), "attempt", *ENTITY_KEYS)
    )
    return entities_df.withColumn("attempt", explode(attempts)).withColumn("seed", seed)


def _resolve_collisions(candidates_df: DataFrame, reserved_df: DataFrame) -> DataFrame:
    """Pick at most one unique, unreserved surrogate per entity, preferring the earliest attempt.

    Reserved values are added as attempt 0 with a null entity, so they outrank every candidate.
    """
    combined_df = candidates_df.union(
        reserved_df.selectExpr("*", "0 AS attempt", "NULL AS entity")
    )
    earliest_df = combined_df.groupBy("kind", "surrogate").agg(
        expr("min(struct(attempt, entity)) AS claim")
    )
    accepted_df = earliest_df.filter("claim.attempt > 0").select(
        "kind", "surrogate", "claim.*"
    )
    return accepted_df.groupBy(*ENTITY_KEYS).agg(
        min_by("surrogate", "attempt").alias("surrogate")
    )


def _build_edits(docs_df: DataFrame, secret_key: str) -> DataFrame:
    """Return the ordered `replacements` and distinct `kinds` for each document with mentions."""
    mentions_df = spill(find_mentions(docs_df).distinct())
    with_surrogates_df = MaterializedLookup(
        assign_surrogates(mentions_df, secret_key)
    ).join_to(mentions_df, ENTITY_KEYS, "document")
    replacement = concat(
        "prefix", apply_original_format(*map(col, ("kind", "rest", "surrogate")))
    )
    return (
        with_surrogates_df.withColumn("replacement", replacement)
        .groupBy("document")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, replacement))).replacement replacements"
            ),
            expr("sort_array(collect_set(kind)) AS kinds"),
        )
    )


def _apply_edits(edit: Column) -> Column:
    text = col("text")
    unmatched_segments = split(text, mention_pattern(text), -1)
    edited_segments = zip_with(
        unmatched_segments,
        edit["replacements"],
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return when(edit.isNull(), text).otherwise(array_join(edited_segments, ""))
