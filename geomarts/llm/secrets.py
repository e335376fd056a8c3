"""Scan for secrets, with a random forest that removes false findings.

A pattern proposes every long run of letters, digits and base-64 signs that has a
digit, and whatever is assigned to a name like "password" or stands in the user part
of a URL. Most are order numbers, hashes, paths or plain words. A forest trained on labelled findings
tells them apart by length, changes of character kind, how much of the candidate
dictionary words cover, the path and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import stored

#: At least twelve characters, one of them a digit, not inside a longer run.
_RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{12,}+={0,2}"
#: A name that tells of a secret, up to where its value starts.
_NAME = r"""(?<![\w.\-])(?=[\w.\-]++["']?\s*+[:=])(?=[\w.\-]*?(?i:passw|passphrase|pwd|secret|token|key))[\w.\-]++["']?\s*+(?::=|=>|[:=])\s*+["']?+"""
#: Its value: up to the closing quote, the next parameter of a URL, or white space, without punctuation that ends a clause.
_VALUE = r"""(?:(?<=")(?=\s*+[^\s"])[^"\n]++(?=")|(?<=')(?=\s*+[^\s'])[^'\n]++(?=')|(?<=[?&][\w.\-]{1,99}=)[^\s&#"'<>]++|(?!["'])(?:\S*[^\s"',;)\]}]|\S++))"""
#: A candidate; its first two groups are what leads to the value, if anything does.
CANDIDATE = rf"({_NAME}){_VALUE}|(://(?:[^\s/:@]*+:)?)[^\s/]+(?=@)|{_RUN}"
#: Characters before and after a candidate in which neighbouring words are looked for.
NEAR = 40
#: Most labelled findings to learn from, words in the dictionary, and trees in the forest.
MOST_FINDINGS, DICTIONARY, TREES = 20_000, 300, 24


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, start, value, before, after, path`` of each candidate; ``start`` counts code points from 0."""
    text = F.col(text_col)
    found = docs.where(text.rlike(CANDIDATE)).select(
        F.col(id_col).alias("doc_id"),
        F.col(path_col).cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("_found"),
        F.zip_with(*(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(i)) for i in (1, 2)), lambda a, b: F.concat(a, b)).alias("_leads"),
        F.split(text, CANDIDATE, -1).alias("_between"),
    )
    sizes = F.zip_with("_between", "_found", lambda a, b: F.length(a) + F.coalesce(F.length(b), F.lit(0)))
    # What leads to a value is among the words before it, and among those after the value that precedes it.
    between = F.zip_with("_between", "_leads", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    each = found.select("*", sizes.alias("_sizes"), between.alias("_around")).select("*", F.posexplode("_found").alias("_i", "_match"))
    before = F.get("_around", F.col("_i"))
    earlier = F.aggregate(F.slice("_sizes", F.lit(1), F.col("_i")), F.lit(0), lambda a, b: a + b)
    return each.select(
        "doc_id",
        (earlier + F.length(before)).alias("start"),
        F.substring("_match", F.length(F.get("_leads", F.col("_i"))) + 1, F.length("_match")).alias("value"),
        F.right(before, F.lit(NEAR)).alias("before"),
        F.left(F.get("_around", F.col("_i") + 1), F.lit(NEAR)).alias("after"),
        "path",
    )


def dictionary(findings: DataFrame) -> list[str]:
    """The most frequent words of four letters or more in and around findings that are no secrets."""
    text = F.lower(F.concat_ws(" ", "before", "value", "after"))
    found = findings.where("secret = 0").select(F.explode(F.regexp_extract_all(text, F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    top = found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY)
    return sorted((r["word"] for r in top.collect()), key=lambda w: (-len(w), w))


def with_features(found: DataFrame, known: list[str]) -> DataFrame:
    """Add the numbers and words by which the forest judges a candidate."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    changes = r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]|(?<=[A-Za-z0-9])[^A-Za-z0-9]"
    left_over = F.aggregate(
        F.array(*map(F.lit, known)).cast("array<string>"), F.lower(value), lambda text, word: F.replace(text, word, F.lit(""))
    )
    before, after = (F.lower(F.coalesce(c, F.lit(""))) for c in ("before", "after"))
    words = lambda name, text, pattern, most: F.transform(
        F.slice(F.reverse(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), 1, most), lambda w: F.concat(F.lit(name), w)
    )
    return found.select(
        "*",
        size.cast("double").alias("_length"),
        share(changes).alias("_changes"),
        share("[0-9]").alias("_digits"),
        share("[A-Z]").alias("_capitals"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("_variety"),
        (1 - F.length(left_over) / size).alias("_covered"),
        before.rlike(r"[=:]\s*[\"']?$").cast("double").alias("_assigned"),
        F.concat(
            words("before ", before, "[a-z]+", 2),
            words("path ", F.lower(F.coalesce("path", F.lit(""))), "[a-z]+", 4),
            F.transform(F.slice(F.regexp_extract_all(after, F.lit("[a-z]+"), F.lit(0)), 1, 2), lambda w: F.concat(F.lit("after "), w)),
            F.array(F.concat(F.lit("next "), F.left(F.coalesce("after", F.lit("")), F.lit(1)))),
        ).alias("_words"),
    )


class SecretJudge:
    """A trained forest with its dictionary."""

    def __init__(self, known: list[str], model: PipelineModel):
        self.known, self.model = known, model

    def judge(self, found: DataFrame) -> DataFrame:
        """``found`` with ``probability``, that a candidate is a secret."""
        names = found.columns
        judged = self.model.transform(with_features(found, self.known))
        return judged.select(*names, F.get(vector_to_array("_probability"), F.lit(1)).alias("probability"))


def learn_findings(findings: DataFrame, most: int = MOST_FINDINGS, seed: int = 3) -> SecretJudge | None:
    """Train on labelled findings: ``value, before, after, path`` and ``secret`` (0 or 1).

    At most ``most`` are used, those with the smallest hashes. Nothing is learned from none.
    """
    usable = findings.where("value != '' and secret is not null")
    sample = stored(usable.orderBy(F.xxhash64("value", "before", "after"), "value").limit(most), "findings")
    if sample.isEmpty():
        return None
    known = dictionary(sample)
    numbers = ["_length", "_changes", "_digits", "_capitals", "_variety", "_covered", "_assigned"]
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="secret", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
        numTrees=TREES, maxDepth=8, seed=seed,
    )
    steps = [HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=128, binary=True), VectorAssembler(inputCols=[*numbers, "_hashed"], outputCol="_features"), forest]
    return SecretJudge(known, Pipeline(stages=steps).fit(with_features(sample, known).withColumn("secret", F.col("secret").cast("double"))))


def scan_secrets(docs: DataFrame, findings: DataFrame, limit: float = 0.5, **columns: str) -> DataFrame:
    """Every candidate in ``docs``, judged by what ``findings`` teach.

    Returns ``doc_id, start, length, kind`` (its first four characters), ``value_sha256``
    (so that findings can be matched without copying secrets), ``probability`` and
    ``secret``. Null and empty texts have no candidates; repeated rows are each reported.
    Without findings to learn from, ``probability`` and ``secret`` are null.
    """
    judge, found = learn_findings(findings), candidates(docs, **columns)
    judged = judge.judge(found) if judge else found.withColumn("probability", F.lit(None).cast("double"))
    return judged.select(
        "doc_id", "start", F.length("value").alias("length"), F.left("value", F.lit(4)).alias("kind"),
        F.sha2("value", 256).alias("value_sha256"), "probability", (F.col("probability") >= limit).alias("secret"),
    )
