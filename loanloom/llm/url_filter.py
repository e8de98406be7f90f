"""Allow or block URLs using explicit rules, falling back to a trained classifier."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.rows import with_struct_fields
from loanloom.llm.url_rules import Rules, apply_rules, parse_host_and_path
from loanloom.workspace import ScratchSpace

NGRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 2**17


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path. Create with ``fit``."""

    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_examples: int = 20_000, penalty: float = 1e-4
    ) -> Self:
        """Train on ``url`` and the boolean ``blocked`` label, with an L2 ``penalty``.

        Unlabelled rows are skipped and the rest are deduplicated by host, path and label. The
        ``max_examples`` rows with the lowest hash form the training set. If it is empty, the
        classifier blocks nothing.
        """
        label = F.col("blocked").cast("boolean").cast("double").alias("label")
        distinct_df = (
            labelled_df.select(*parse_host_and_path(F.col("url")), label)
            .dropna()
            .distinct()
        )
        sample = distinct_df.orderBy(F.xxhash64("host", "path", "label")).limit(
            max_examples
        )
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, family="binomial", tol=1e-4
        )
        with ScratchSpace(labelled_df.sparkSession) as scratch:
            examples = scratch.table(sample)
            if examples.isEmpty():
                return cls(None)
            # Save and reload: a newly fitted model references its SparkSession, which cannot
            # always be serialized for tasks.
            model_path = scratch.path()
            estimator.fit(_with_features(examples)).save(model_path)
            return cls(LogisticRegressionModel.load(model_path))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that a row's ``host`` and ``path`` are blocked."""
        if self.model is None:
            return urls.withColumn("block_score", F.lit(0.0))
        features_df = _with_features(
            urls.select(F.struct("*").alias("row"), "host", "path")
        )
        score = vector_to_array(F.col("probability"))[1].alias("block_score")
        return with_struct_fields(
            self.model.transform(features_df), F.struct(score), "row.*"
        )

    def accuracy(self, labelled_df: DataFrame) -> float | None:
        """Return the fraction of labelled rows classified correctly. Prefer a held-out set."""
        is_correct = (F.col("verdict") == "block") == F.col("blocked").cast("boolean")
        return (
            classify_urls(labelled_df, self)
            .agg(F.avg(is_correct.cast("int")))
            .first()[0]
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Rules = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its score is at least
    ``threshold``. Each row is classified independently from its full URL, and a null URL is treated
    as empty. Existing columns with the same names are replaced.
    """
    predicted_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    scored_df = classifier.score(apply_rules(pages, rules))
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _with_features(urls: DataFrame) -> DataFrame:
    ngrams = F.concat(
        *(_ngrams(field, n) for field in ("host", "path") for n in NGRAM_LENGTHS)
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="seen", numFeatures=HASH_BUCKETS, binary=True
    )
    normalizer = Normalizer(inputCol="seen", outputCol="features")
    return normalizer.transform(hashing_tf.transform(urls.withColumn("grams", ngrams)))


def _ngrams(field: str, n: int) -> Column:
    """Return the character n-grams of a field padded with start and end markers.

    Each n-gram is prefixed with the field name so that different fields share no features.
    """
    padded = F.concat(F.lit("^"), field, F.lit("$"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{field}:"), ngram))
