"""Chance that a person is killed, learnt from person and vehicle attributes.

A logistic regression (Spark ML, fitted with distributed gradient steps)
over one-hot coded person attributes (type, seat, gender, ethnicity, alcohol
result, licence type, age band) and vehicle attributes of the person's unit
(unit type, body style, damage scale, first contributing factor, vehicle
age band).  Codes are upper-cased and trimmed so spelling variants share a
category; unseen or NULL codes get a category of their own.  The time of
death is never a feature, since only killed persons have one.

Training uses the crashes whose hashed id falls outside the held-out fifth,
so all persons of a crash are on the same side.  Classes are not
re-weighted, so ``p_killed`` stays a calibrated chance (its mean follows the
share of killed persons) rather than a score.  Every clean person row is
then scored.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.predicates import age_band
from roadstats.functions.times import utc_year
from roadstats.operators.incremental import latest_per_key
from roadstats.session import materialize
from roadstats.sources.tables import PERSON_KEY, UNIT_KEY

PERSON_CODES = ("prsn_type_id", "prsn_occpnt_pos_id", "prsn_gndr_id",
                "prsn_ethnicity_id", "prsn_alc_rslt_id", "drvr_lic_type_id")
UNIT_CODES = ("unit_desc_id", "veh_body_styl_id", "veh_dmag_scl_1_id",
              "contrib_factr_1_id")
FEATURES = (*PERSON_CODES, *UNIT_CODES, "age_band", "vehicle_age")
HELD_OUT_BUCKET = 0


def _code(col: str):
    return F.upper(F.trim(F.col(col)))


def model_input(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per clean person row: key, label ``killed`` (0/1), the
    ``held_out`` flag and the categorical features as text.

    A unit key may carry several versions (resent corrections); one version
    per key is chosen, so joining never multiplies persons.  Persons whose
    unit is missing get NULL vehicle features.
    """
    unit_cols = [*UNIT_KEY, *UNIT_CODES, "veh_mod_year", "crash_ts"]
    one_unit = latest_per_key(units.select(*unit_cols), UNIT_KEY)
    vehicle_age = utc_year("crash_ts") - F.col("veh_mod_year")
    vehicles = one_unit.select(
        *UNIT_KEY, *[_code(c).alias(c) for c in UNIT_CODES],
        F.when(vehicle_age.isNull(), "unknown").when(vehicle_age <= 3, "0-3")
         .when(vehicle_age <= 10, "4-10").otherwise("11+").alias("vehicle_age"))
    people = persons.select(
        *PERSON_KEY,
        (_code("prsn_injry_sev_id") == "KILLED").cast("int").alias("killed"),
        *[_code(c).alias(c) for c in PERSON_CODES],
        age_band("prsn_age").alias("age_band"))
    held = (F.pmod(F.xxhash64("crash_id"), F.lit(5)) == HELD_OUT_BUCKET).alias("held_out")
    return (people.join(vehicles, list(UNIT_KEY), "left")
            .select(*PERSON_KEY, F.coalesce("killed", F.lit(0)).alias("killed"), held,
                    *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in FEATURES]))


#: Columns of the hashed feature vector, and a bound on the fit that convergence
#: keeps it far from.
HASHED_FEATURES = 4096
MAX_ITERATIONS = 1000

#: Parquet options that keep the size of a file near that of its rows in memory.
PLAIN_TEXT = {"parquet.enable.dictionary": "false"}


def _stages() -> Pipeline:
    # Hashing needs no vocabulary, so dirty codes never gather on the driver.
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="killed",
                           maxIter=MAX_ITERATIONS, tol=1e-6, regParam=0.001, elasticNetParam=0.0),
    ])


def fit(data: DataFrame) -> PipelineModel:
    """Fit the feature stages and the regression on the rows not held out."""
    return _stages().fit(data.where(~F.col("held_out")))


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    """``crash_id, unit_nbr, prsn_nbr, killed, held_out, p_killed``."""
    scored = model.transform(data)
    return scored.select(*PERSON_KEY, "killed", "held_out",
                         vector_to_array("probability")[1].alias("p_killed"))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out crashes."""
    held = scored.where(F.col("held_out")).select(
        F.col("p_killed").alias("rawPrediction"), F.col("killed").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)


def fatality_risk(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Fit on the training crashes and score every clean person row.

    The model input is written once: fitting passes over it several
    times (class rate, category indexing, gradient steps, scoring), and each
    pass then reads the written rows instead of cleaning and joining again.
    Spark cuts files into tasks by their size on disk, and dictionaries would
    shrink these codes to a fraction of the feature vectors that a task holds,
    so they are written without.
    """
    data = materialize(model_input(persons, units), "model_input", **PLAIN_TEXT)
    return score(fit(data), data)


def held_out_log_loss(scored: DataFrame) -> tuple[float, float]:
    """(log loss of ``p_killed``, log loss of the training share as a constant
    guess) on the held-out crashes."""
    eps = 1e-12
    p = F.least(F.greatest(F.col("p_killed"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("killed")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    base = scored.where(~F.col("held_out")).agg(F.avg("killed")).first()[0] or 0.0
    base = min(max(base, eps), 1 - eps)
    const = -(y * F.lit(math.log(base))
              + (1 - y) * F.lit(math.log(1 - base)))
    row = scored.where(F.col("held_out")).agg(F.avg(loss), F.avg(const)).first()
    return float(row[0]), float(row[1])
