"""Quality rules: statistics of each text, fixed limits, and robust outliers within each language and source.

Documents are described by a few transformed statistics. For each language and
source the minimum covariance determinant gives a centre and a covariance that bad
documents can't distort: from a robust start, concentration steps repeat "take the
``CORE`` share of documents nearest to the centre, then estimate anew from them" until
the determinant no longer falls. A document too far from the centre by Mahalanobis
distance is rejected. Each language is estimated first, from its own documents alone.
Within a source its estimate then counts like ``LANGUAGE_WEIGHT`` further documents,
so a small source is judged much like its language and a large one by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.common import read_table, stored, words

#: Share of a group's documents from which its centre and covariance are estimated.
CORE = 0.75
#: Documents for which a language's estimate counts in that of each of its sources.
LANGUAGE_WEIGHT = 200
#: The compared statistics, each with a spread that is normal in any group, however alike its documents are.
FEATURES = {"length": 0.7, "word_length": 0.5, "symbols": 0.05, "dup_lines": 0.15, "repeats": 0.2}
#: Median and upper 1e-4 quantile of the chi-squared distribution with as many degrees of freedom as features.
CHI2_MEDIAN, CHI2_LIMIT = 4.3515, 25.7


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(w: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more in the array ``w``.

    Each window is a 64-bit hash. Only where two are equal are the hashes sorted, each with
    its window's place, to find the places that repeat.
    """
    n = F.size(w)
    hashes = F.when(n < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    )

    def covered(s: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(s, i)["hash"], F.lit(False))
        at = F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        add = lambda a, x: F.struct((a["words"] + x + 3 - F.greatest(a["end"], x)).alias("words"), (x + 3).alias("end"))
        return F.aggregate(at, start, add, lambda a: a["words"].cast("long"))

    def of(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_let(placed, covered))

    return _let(hashes, of)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang, source`` and the counts of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur again in the text). A
    null text has none of these.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    w = words(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(w, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
    ))
    return docs.select(
        F.col(id_col).alias("doc_id"), "lang", "source", counts.alias("_counts"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.size(F.split(text, "\n"))).alias("_lines"),
    ).select(
        "doc_id", "lang", "source", "_counts.n_words", "_counts.word_chars", "n_symbols", "n_dup_lines", "_counts.n_repeat_words", "_lines"
    )


def _with_groups(stats: DataFrame) -> DataFrame:
    """Add ``_language``, and ``_group`` for language and source; nulls have their own."""
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return stats.select("*", lang.alias("_language"), F.concat(lang, F.lit("\t"), source).alias("_group"))


def _features(stats: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return stats.select(
        "*",
        F.log1p("n_words").alias("length"),
        (F.col("word_chars") / n).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))).alias("symbols"),
        (F.col("n_dup_lines") / F.col("_lines")).alias("dup_lines"),
        (F.col("n_repeat_words") / n).alias("repeats"),
    )


def _with_languages(found: DataFrame, languages: DataFrame) -> DataFrame:
    """Centres and covariances of groups as if ``LANGUAGE_WEIGHT`` documents of their language's estimate were added."""
    n, col = len(FEATURES), F.col
    usual = languages.select(col("_group").alias("_language"), *(col(c).alias(f"of_{c}") for c in languages.columns if c[:2] in ("m_", "c_")))
    share = LANGUAGE_WEIGHT / (col("_n") + LANGUAGE_WEIGHT)
    mixed = lambda c: (1 - share) * col(c) + share * col(f"of_{c}")
    apart = lambda i: col(f"m_{i}") - col(f"of_m_{i}")
    return found.join(usual, "_language").select(
        "_group",
        *(mixed(f"m_{i}").alias(f"m_{i}") for i in range(n)),
        *((mixed(f"c_{i}_{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"c_{i}_{j}") for i in range(n) for j in range(i + 1)),
    )


def _estimates(rows: DataFrame, languages: DataFrame | None) -> DataFrame:
    """For each group, centre ``m_<i>``, covariance ``c_<i>_<j>``, its inverse Cholesky factor ``w_<i>_<j>``, and ``logdet``."""
    names = list(FEATURES)
    out = rows.groupBy("_group", "_language").agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
        *(F.covar_pop(x, names[j]).alias(f"c_{i}_{j}") for i, x in enumerate(names) for j in range(i + 1)),
    )
    if languages is not None:
        out = _with_languages(out, languages)
    col = F.col
    for j, floor in enumerate(FEATURES.values()):
        left = col(f"c_{j}_{j}") + floor**2
        for k in range(j):
            left = left - col(f"l_{j}_{k}") ** 2
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(left))
        for i in range(j + 1, len(names)):
            left = col(f"c_{i}_{j}")
            for k in range(j):
                left = left - col(f"l_{i}_{k}") * col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", left / col(f"l_{j}_{j}"))
    for i in range(len(names)):
        for j in range(i + 1):
            left = F.lit(float(i == j))
            for k in range(j, i):
                left = left - col(f"l_{i}_{k}") * col(f"w_{k}_{j}")
            out = out.withColumn(f"w_{i}_{j}", left / col(f"l_{i}_{i}"))
    logdet = sum((2 * F.log(col(f"l_{i}_{i}")) for i in range(len(names))), F.lit(0.0))
    return out.select("_group", *(c for c in out.columns if c[:2] in ("m_", "c_", "w_")), logdet.alias("logdet"))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance from their group's centre."""
    names = list(FEATURES)
    far = F.lit(0.0)
    for i in range(len(names)):
        z = F.lit(0.0)
        for j in range(i + 1):
            z = z + F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}"))
        far = far + z * z
    return rows.join(estimates, "_group").select(*rows.columns, far.alias("d2"))


def _core(rows: DataFrame) -> DataFrame:
    """The ``CORE`` share of each group's rows with the smallest ``d2``."""
    limits = stored(rows.groupBy("_group").agg(F.percentile_approx("d2", CORE, 100_000).alias("_limit")), "core-limits")
    return rows.join(limits, "_group").where("d2 <= _limit").drop("_limit", "d2")


def _concentrated(rows: DataFrame, languages: DataFrame | None = None) -> DataFrame:
    """Estimates of each group from its core, drawn towards ``languages`` if given."""
    # One row a group, written first: joined from there, a large group's rows stay where they are.
    middle = stored(rows.groupBy("_group").agg(*(F.percentile_approx(x, 0.5, 10_000).alias(f"_{x}") for x in FEATURES)), "group-medians")
    near = sum(((F.col(x) - F.col(f"_{x}")) / F.lit(s)) ** 2 for x, s in FEATURES.items())
    estimates = stored(_estimates(_core(rows.join(middle, "_group").select(*rows.columns, near.alias("d2"))), languages), "estimates")
    falling = True
    while falling:
        # No step can raise the determinant; steps end when no group's still falls noticeably.
        after = stored(_estimates(_core(_distances(rows, estimates)), languages), "estimates")
        fall = after.join(estimates.select("_group", F.col("logdet").alias("_before")), "_group").agg(F.max(F.col("_before") - F.col("logdet")))
        falling = (fall.first()[0] or 0.0) > 0.01
        estimates = after
    return estimates


def _medians(found: DataFrame) -> DataFrame:
    """``_group, _language, _n`` and the median of ``d2``, at least that of a normal distribution."""
    median = F.greatest(F.percentile_approx("d2", 0.5, 10_000), F.lit(CHI2_MEDIAN))
    return found.groupBy("_group", "_language").agg(F.count(F.lit(1)).alias("_n"), median.alias("_median"))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``_language``, ``_group`` and the features) and their robust squared distance ``d2``.

    Distances are scaled so that each group's median is that of a normal distribution.
    The medians of small groups are drawn towards their language's, as the estimates are.
    """
    whole = rows.withColumn("_group", F.col("_language"))
    languages = _concentrated(whole)
    usual = _medians(_distances(whole, languages)).select("_language", F.col("_median").alias("_usual"))
    found = _distances(rows, _concentrated(rows, languages))
    share = LANGUAGE_WEIGHT / (F.col("_n") + LANGUAGE_WEIGHT)
    median = F.exp((1 - share) * F.log("_median") + share * F.log("_usual"))
    scales = stored(_medians(found).join(usual, "_language").select("_group", (CHI2_MEDIAN / median).alias("_scale")), "scales")
    return found.join(scales, "_group").withColumn("d2", F.col("d2") * F.col("_scale")).drop("_scale")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of each document.

    Returns one row per row of ``docs``: ``doc_id, lang, source``, the counts of
    :func:`text_statistics`, ``base_failed`` (fewer than 50 words, or more than half of
    them in repeated windows), ``distance`` (squared; null if ``base_failed``) and
    ``kept``. Only documents within the fixed limits take part in the estimates. Null
    languages and sources form groups of their own; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(_features(text_statistics(docs, id_col, text_col)).withColumn("base_failed", failed), "text-statistics")
    judged = robust_distances(stored(_with_groups(stats.where(~F.col("base_failed"))), "quality-groups"))
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    good = judged.select(*columns, F.col("d2").alias("distance"), (F.col("d2") <= CHI2_LIMIT).alias("kept"))
    bad = stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return good.unionByName(bad)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
