"""A learned model of the upstream defect label, for claims that arrive without one.

The rule checks say whether a claim breaks a business rule; the defect label says what the
upstream system planted or found. The two disagree on some rows (a clean claim can be an
off-formulary payment without prior authorization; a planted drug code can still be eleven
digits). This model learns the label from the claim's other fields, so unlabelled rows and
newly arriving claims get the label the upstream process would most likely have given.

Every feature is a built-in expression over one row, so the fitted model scores a batch
table or a streaming DataFrame alike, with no group context. Training is Spark ML's
distributed decision tree: each level is one aggregation of split statistics over the
training rows, and node assignments are checkpointed to the session's checkpoint folder.

Rows are split into training and holdout by a hash of their fields (the label excluded), so
identical rows always land on the same side and holdout accuracy is not inflated by copies.
Rows without a label are scored but never trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.schema import CLAIMS_COLUMNS
from rxclaims.session import checkpoint_root

LABEL = "data_quality_flag"
PREDICTED = "predicted_flag"
CONFIDENCE = "prediction_confidence"
SPLIT = "split"
TRAIN, HOLDOUT, UNLABELLED = "train", "holdout", "unlabelled"

#: Training rows that one task holds in memory, about 150 MB.
ROWS_A_TASK = 500_000

#: Share of labelled rows kept out of training, in hundredths.
HOLDOUT_PERCENT = 20

# Categorical fields, indexed with a bucket of their own for unseen or missing values after
# case, spacing and punctuation are folded ("Paid ", "PAID" and "paid" are one value).
CATEGORICAL = ["plan_type", "drug_tier", "formulary_status", "prior_auth_flag", "claim_status"]
_CAT = "_cat_"
_IDX = "_idx_"
_LABEL_IDX = "_label_idx"
_FEATURES = "_features"


def _num(col: Column) -> Column:
    return col.cast("double")


def _flag(pred: Column) -> Column:
    return F.when(pred, 1.0).otherwise(0.0)


def feature_columns() -> dict[str, Column]:
    """Numeric features of one claim row, by name. Missing values map to -1 or a flag."""
    ndc, npi = F.col("ndc_code"), F.col("prescriber_npi")
    lag = F.datediff("claim_submission_date", "dispensing_date")
    paid, copay = F.col("paid_amount"), F.col("copay_amount")
    return {
        "ndc_missing": _flag(ndc.isNull()),
        "ndc_length": F.coalesce(_num(F.length(ndc)), F.lit(-1.0)),
        "ndc_non_digits": F.coalesce(
            _num(F.length(F.regexp_replace(ndc, "[0-9]", ""))), F.lit(-1.0)
        ),
        "ndc_zero_digits": F.coalesce(
            _num(F.length(ndc) - F.length(F.regexp_replace(ndc, "0", ""))), F.lit(-1.0)
        ),
        "npi_missing": _flag(npi.isNull() | (F.trim(npi) == "")),
        "npi_length": F.coalesce(_num(F.length(F.trim(npi))), F.lit(-1.0)),
        "dates_missing": _flag(lag.isNull()),
        "submission_lag_days": F.coalesce(_num(lag), F.lit(0.0)),
        "paid": F.coalesce(_num(paid), F.lit(-1.0)),
        "copay": F.coalesce(_num(copay), F.lit(-1.0)),
        "plan_paid": F.coalesce(_num(F.col("plan_paid_amount")), F.lit(-1.0)),
        "copay_minus_paid": F.coalesce(_num(copay - paid), F.lit(0.0)),
        "copay_over_paid": _flag(F.coalesce(copay > paid, F.lit(False))),
        "days_supply": F.coalesce(_num(F.col("days_supply")), F.lit(-1.0)),
        "quantity": F.coalesce(_num(F.col("quantity_dispensed")), F.lit(-1.0)),
    }


def folded_text(col: str | Column) -> Column:
    """Lower case, with each run of non-alphanumeric characters one space, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " "))


def with_features(claims: DataFrame) -> DataFrame:
    """The claims with the numeric features and the folded categorical text added."""
    folded = {_CAT + c: folded_text(c) for c in CATEGORICAL}
    return claims.withColumns({**feature_columns(), **folded})


def split_column(holdout_percent: int = HOLDOUT_PERCENT) -> Column:
    """``train``, ``holdout`` or ``unlabelled`` for each row, fixed by the row's fields."""
    fields = [c for c in CLAIMS_COLUMNS if c != LABEL]
    bucket = F.pmod(F.xxhash64(*fields), F.lit(100))
    return (
        F.when(F.col(LABEL).isNull(), F.lit(UNLABELLED))
        .when(bucket < holdout_percent, F.lit(HOLDOUT))
        .otherwise(F.lit(TRAIN))
    )


def label_pipeline(max_depth: int = 8, seed: int = 7, max_bins: int = 64) -> Pipeline:
    """Index categoricals (all in one pass) and the label, assemble the features and fit a
    decision tree. ``max_bins`` must exceed the number of values of every category."""
    indexer = StringIndexer(
        inputCols=[_CAT + c for c in CATEGORICAL], outputCols=[_IDX + c for c in CATEGORICAL],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    label_indexer = StringIndexer(inputCol=LABEL, outputCol=_LABEL_IDX,
                                  stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=[*feature_columns(), *[_IDX + c for c in CATEGORICAL]], outputCol=_FEATURES
    )
    tree = DecisionTreeClassifier(
        featuresCol=_FEATURES, labelCol=_LABEL_IDX, predictionCol="_prediction",
        probabilityCol="_probability", rawPredictionCol="_raw", maxDepth=max_depth,
        maxBins=max_bins, seed=seed, cacheNodeIds=True, checkpointInterval=5,
    )
    return Pipeline(stages=[indexer, label_indexer, assembler, tree])


def train_label_model(labelled: DataFrame, max_depth: int = 8) -> PipelineModel:
    """Fit the label model on claims with a label. Rows without one are left out.

    The tree keeps its training rows in memory, where they take many times their size on disk, so
    file splits of more than ``ROWS_A_TASK`` rows are dealt over more tasks first.
    """
    checkpoint_root(labelled.sparkSession)
    rows = with_features(labelled.where(F.col(LABEL).isNotNull()))
    count, *values = rows.agg(F.count(F.lit(1)), *(F.count_distinct(_CAT + c) for c in CATEGORICAL)).first()
    *indexers, tree = label_pipeline(max_depth, max_bins=max(64, max(values) + 2)).getStages()
    indexed = Pipeline(stages=indexers).fit(rows)
    points = indexed.transform(rows).select(_FEATURES, _LABEL_IDX)
    tasks = -(-count // ROWS_A_TASK)
    if tasks > points.rdd.getNumPartitions():
        points = points.repartition(tasks)
    labels = indexed.stages[1].labels
    to_text = IndexToString(inputCol="_prediction", outputCol=PREDICTED, labels=labels)
    return PipelineModel(stages=[*indexed.stages, tree.fit(points), to_text])


def predict_labels(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """The claims with ``predicted_flag`` and ``prediction_confidence`` (the winning class's
    share of training rows in its leaf). Works on streaming DataFrames too."""
    scored = model.transform(with_features(claims))
    confidence = F.array_max(vector_to_array("_probability"))
    return scored.select(*claims.columns, PREDICTED, confidence.alias(CONFIDENCE))


def classify_defect_labels(
    claims: DataFrame, holdout_percent: int = HOLDOUT_PERCENT, max_depth: int = 8
) -> DataFrame:
    """Train on the training split of the labelled claims and score every row.

    One row per input row: claim, member, the split it fell in, its label (NULL when
    unlabelled), the predicted label and the prediction's confidence. Without a labelled claim
    to learn from, both are NULL.
    """
    tagged = claims.withColumn(SPLIT, split_column(holdout_percent))
    training = tagged.where(F.col(SPLIT) == TRAIN).drop(SPLIT)
    if training.isEmpty():
        unknown = {PREDICTED: F.lit(None).cast("string"), CONFIDENCE: F.lit(None).cast("double")}
        return tagged.withColumns(unknown).select("claim_id", "member_id", SPLIT, LABEL, PREDICTED, CONFIDENCE)
    model = train_label_model(training, max_depth)
    scored = predict_labels(model, tagged)
    return scored.select("claim_id", "member_id", SPLIT, LABEL, PREDICTED, CONFIDENCE)


def label_model_report(predictions: DataFrame) -> DataFrame:
    """Per split and true label: rows, correctly predicted rows and recall, plus one
    ``ALL`` row per split with the overall accuracy. Unlabelled rows have no recall."""
    correct = F.sum(_flag(F.col(PREDICTED) == F.col(LABEL))).cast("long")
    labelled = predictions.where(F.col(LABEL).isNotNull())
    per_label = labelled.groupBy(SPLIT, LABEL).agg(
        F.count(F.lit(1)).alias("rows"), correct.alias("correct")
    )
    overall = labelled.groupBy(SPLIT).agg(
        F.lit("ALL").alias(LABEL), F.count(F.lit(1)).alias("rows"), correct.alias("correct")
    )
    return per_label.unionByName(overall).withColumn(
        "recall", F.round(F.col("correct") / F.col("rows"), 4)
    )
