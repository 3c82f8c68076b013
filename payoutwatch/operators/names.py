"""Names compared whatever their case, accents, word order and punctuation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.session import staged

# Forms up to this length are blocked by what is left without one or two characters, which
# gives n * (n + 1) / 2 + 1 keys for n characters.  Longer ones share a third of their text.
SHORT = 32
EDITS = 2


def comparison_form(name: str) -> str:
    """Words in code-point order, in lower case and without combining marks."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    kept = (c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain.lower())
    return " ".join(sorted("".join(kept).split()))


@F.pandas_udf(T.StringType())
def comparison_forms(names: pd.Series) -> pd.Series:
    return names.map(comparison_form)


def _without_characters(form: Column) -> Column:
    """Hashes of a text and of all texts left when one or two characters are taken out."""
    n = F.length(form)

    def between(start: Column, stop: Column) -> Column:
        return F.substring(form, start, F.greatest(stop - start, F.lit(0)))

    def places(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    one, end = F.lit(1), n + 1
    single = F.transform(places(one, n), lambda i: F.concat(between(one, i), between(i + 1, end)))
    double = F.flatten(F.transform(places(one, n), lambda i: F.transform(
        places(i + 1, n), lambda j: F.concat(between(one, i), between(i + 1, j), between(j + 1, end)))))
    return F.array_distinct(F.transform(F.concat(F.array(form), single, double), lambda text: F.xxhash64(text)))


def _thirds(form: Column, length: Column, reach: int = 0) -> Column:
    """Hashes of the pieces of ``form`` around where a text of ``length`` has its thirds.

    Two edits leave one third of a text whole and move it by two places at most.
    """

    def pieces(third: int) -> Column:
        start, stop = (F.floor(length * k / (EDITS + 1)).cast("int") for k in (third, third + 1))
        return F.transform(F.sequence(F.lit(-reach), F.lit(reach)), lambda shift: F.xxhash64(
            length, F.lit(third), F.substring(form, F.greatest(start + 1 + shift, F.lit(1)), stop - start)))

    return F.array_distinct(F.flatten(F.array(*map(pieces, range(EDITS + 1)))))


def close_forms(forms: DataFrame) -> DataFrame:
    """Pairs of different texts of column ``form`` at most two edits apart: ``one``, ``other``, ``edits``.

    Only texts with a common key are compared, and each pair is verified.  A text has up to
    hundreds of keys, so its hash goes with them in its place.
    """
    form, n, hashed = F.col("form"), F.length("form"), F.xxhash64("form")
    short = forms.where(n <= SHORT + EDITS).select(hashed.alias("text"), F.explode(_without_characters(form)).alias("key"))
    long = forms.where(n > SHORT)
    own = long.select(hashed.alias("text"), F.explode(_thirds(form, n)).alias("key"))
    lengths = long.select("form", F.explode(F.sequence(n - EDITS, n + EDITS)).alias("length"))
    near = lengths.select(hashed.alias("text"), F.explode(_thirds(form, F.col("length"), EDITS)).alias("key"))

    def meeting(ones: DataFrame, others: DataFrame) -> DataFrame:
        # Spark estimates sizes before the keys are made, so it would take a large side for a small one to broadcast.
        return ones.withColumnRenamed("text", "a").join(others.withColumnRenamed("text", "b").hint("merge"), "key")

    pairs = meeting(short, short).where("a < b").union(meeting(own, near).where("a <> b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ones, others = (forms.select(hashed.alias(h), form.alias(f)) for h, f in (("a", "one"), ("b", "other")))
    pairs = pairs.join(ones, "a").join(others, "b").select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
    return pairs.withColumn("edits", F.levenshtein("one", "other", EDITS)).where("edits >= 0")


def matching_names(directory: DataFrame) -> DataFrame:
    """Pairs of patron numbers with names at most two edits apart: ``patron_id``, ``other_id``, ``edits``.

    ``directory`` has ``patron_id`` and ``customer_name``.  A number with several names
    counts with each.  Null names and those without a letter or digit match nothing.
    """
    known = directory.where("patron_id IS NOT NULL AND customer_name IS NOT NULL").distinct()
    names = staged(
        known.select("patron_id", comparison_forms("customer_name").alias("form")).where("form <> ''").distinct(), "names"
    )
    # A few bytes of names make many keys, so Spark mustn't merge these partitions by their size.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = names.select("form").repartition(tasks, "form").distinct()
    close = close_forms(forms).union(forms.select("form", "form", F.lit(0)))
    ones, others = (names.select(F.col("patron_id").alias(p), F.col("form").alias(f)) for p, f in (("a", "one"), ("b", "other")))
    pairs = ones.join(close, "one").join(others, "other").where("a <> b")
    return pairs.groupBy(F.least("a", "b").alias("patron_id"), F.greatest("a", "b").alias("other_id")).agg(
        F.min("edits").alias("edits")
    )
