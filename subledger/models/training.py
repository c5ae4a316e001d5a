"""Training, scoring and persistence for user-level binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from subledger.functions.columns import alias_columns
from subledger.plans.steps import publish_once
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize, new_run_folder
from subledger.storage.snapshots import SnapshotWriter

# Users whose ID is a multiple of this form the holdout set: they are scored but excluded from training.
HOLDOUT_MODULUS = 5
REGULARISATION = 0.01
MAX_ITERATIONS = 20
# Beyond this precision, probabilities depend on the order in which partitions are aggregated.
ROUNDING_DIGITS = 8


def _count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the number of positive labels and the number of non-null labels."""
    return tuple(df.agg(count_if("label"), count("label")).first())


def _quality(
    scores: DataFrame, training_count: int, model_path: str | None
) -> DataFrame:
    """Return one row of evaluation metrics. ROC AUC is null unless the holdout set contains both classes."""
    holdout = scores.filter("held_out AND label IS NOT NULL")
    positive_count, holdout_count = _count_labels(holdout)
    auc = None
    if 0 < positive_count < holdout_count:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(
            holdout.selectExpr("double(label) AS label", "probability")
        )
    return holdout.agg(
        *alias_columns(
            training_users=lit(training_count).cast("bigint"),
            held_out_users=count("*"),
            held_out_auc=lit(auc).cast("double"),
            model_path=lit(model_path).cast("string"),
        )
    )


def fit_and_score(
    shop: Shop,
    name: str,
    examples: DataFrame,
    featurizers: Sequence[Transformer],
    output_dir: str | None,
) -> DataFrame:
    """Fit a logistic regression and return ``user_id``, ``label``, ``held_out`` and ``probability`` for all examples.

    ``examples`` contains ``user_id``, a boolean ``label`` (null if not yet known) and the columns that
    ``featurizers`` transform into ``features``. Writes the ``<name>_scores`` and ``<name>_quality`` tables and saves
    the model at the latter's ``model_path``. If the training set lacks either class, no model is fitted and every
    user is scored with the smoothed positive rate.
    """

    def write_outputs(writer: SnapshotWriter) -> None:
        dataset = materialize(
            examples.withColumn("held_out", col("user_id") % HOLDOUT_MODULUS == 0)
        )
        training = dataset.filter("NOT held_out AND label IS NOT NULL").withColumn(
            "target", col("label").cast("double")
        )
        positive_count, training_count = _count_labels(training)
        if 0 < positive_count < training_count:
            classifier = LogisticRegression(
                labelCol="target",
                regParam=REGULARISATION,
                maxIter=MAX_ITERATIONS,
                tol=1e-4,
            )
            model_path = writer.path_for(f"{name}_model")
            Pipeline(stages=[*featurizers, classifier]).fit(training).save(model_path)
            # Reload the model: a freshly fitted one holds its session, which is unserializable after observing a query.
            model = PipelineModel.load(model_path)
            scored = model.transform(dataset).withColumn(
                "probability",
                F.round(vector_to_array("probability")[1], ROUNDING_DIGITS),
            )
        else:
            model_path = None
            scored = dataset.withColumn(
                "probability", lit((positive_count + 1) / (training_count + 2))
            )
        writer.write(
            f"{name}_scores",
            scored.select("user_id", "label", "held_out", "probability"),
        )
        writer.write(
            f"{name}_quality",
            _quality(writer.read(f"{name}_scores"), training_count, model_path),
        )

    return publish_once(
        shop, output_dir or new_run_folder(shop.spark, name), name, write_outputs
    ).table(f"{name}_scores")


def load_model(spark: SparkSession, output_dir: str, name: str) -> PipelineModel | None:
    """Load the model saved by a run, or return None if the run had insufficient training data."""
    path = Shop.open(spark, output_dir).table(f"{name}_quality").first().model_path
    return PipelineModel.load(path) if path else None
