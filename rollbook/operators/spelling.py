"""Fuzzy matching of spelling variants within edit distance 1, without pairwise comparison."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import materialize


def with_most_common_variant(names: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add the most frequent name in the same scope whose `form` is within edit distance 1.

    `names` has one row per scope and `name`, with its frequency (`uses`) and the `form` to compare.
    The result adds `nearby_name` and `nearby_uses`. A name may match itself, and ties go to the
    name that sorts first. An edit inserts, deletes or substitutes one code point.
    """
    keyed = names.withColumn("form_id", _digest(F.to_json(F.struct(*scope, "form"))))
    sort_key = F.struct((-F.col("uses")).alias("rarity"), "name")
    forms = materialize(
        keyed.groupBy("form_id", *scope, "form").agg(F.min(sort_key).alias("best"))
    )
    best_names = forms.select("form_id", "best")

    shared_patterns = materialize(_find_shared_patterns(forms, scope))
    candidates = lookup_join(shared_patterns, best_names, ["form_id"]).select(
        "form_id",
        F.min("best").over(Window.partitionBy(*scope, "pattern")).alias("best"),
    )
    best_matches = (
        best_names.union(candidates).groupBy("form_id").agg(F.min("best").alias("best"))
    )
    return lookup_join(keyed, best_matches, ["form_id"]).select(
        *names.columns,
        F.col("best.name").alias("nearby_name"),
        (-F.col("best.rarity")).alias("nearby_uses"),
    )


def _find_shared_patterns(forms: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the wildcard patterns that each form shares with another form in its scope.

    A pattern replaces one character with a wildcard or inserts a wildcard at one position. Two
    forms are at edit distance 1 if and only if they share a pattern. Regardless of scope size, a
    pattern matches at most one form per character of the alphabet, plus one where the wildcard is
    empty. Patterns are identified by the hashes of the prefix and suffix around the wildcard, which
    take one pass from each end of the form, so the cost per form is linear in its length.
    """

    def hash_prefixes(form: str) -> list[bytes]:
        hasher = hashlib.md5(usedforsecurity=False)
        digests = [hasher.digest()]
        for character in form:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    def hash_patterns(form: str) -> list[bytes]:
        prefixes = hash_prefixes(form)
        suffixes = hash_prefixes(form[::-1])[::-1]
        pairs = (*zip(prefixes, suffixes), *zip(prefixes, suffixes[1:]))
        return [
            hashlib.md5(left + right, usedforsecurity=False).digest()
            for left, right in pairs
        ]

    @F.arrow_udf("array<binary>")
    def hash_patterns_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_patterns, texts.to_pylist()), pa.list_(pa.binary()))

    return (
        forms.select(
            *scope, "form_id", F.explode(hash_patterns_udf("form")).alias("pattern")
        )
        .withColumn("forms", F.count("*").over(Window.partitionBy("pattern", *scope)))
        .filter(F.col("forms") > 1)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))
