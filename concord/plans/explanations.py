"""Explaining every violation across repeated runs, without asking a model the same question twice.

Each reply is kept with a digest of its prompt.  A later run asks only where no
valid reply to the very same prompt is stored, so a violation that persists
costs nothing, while an edited vocabulary or new evidence is asked about anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.plans import inference as inf
from concord.session import run_folder
from concord.sources.stores import reread
from concord.streaming.snapshots import path_exists


class ReplyStore:
    """Every raw reply of a model, failed ones flagged; replies are only ever added.

    ``calls_per_write`` bounds what a run that is stopped has paid for but not kept.
    """

    SCHEMA = ("company_id string, rule_id string, violation_id string, prompt_key string, run_no int, response_text string, "
              "model_error string, parsed_ok boolean, explanation string, likely_cause string, impact_eur double")

    def __init__(self, spark: SparkSession, path: str, calls_per_write: int = 10_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.calls_per_write = calls_per_write

    def replies(self) -> DataFrame:
        """One row per call of the model."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def ask(self, prompts: DataFrame, model: inf.ModelFn, run_no: int) -> int:
        """Ask ``model`` about those of ``prompts`` without a valid reply; returns how many these are.

        A prompt whose reply failed is asked again, but once in a run: repeating a
        run after it was stopped asks only what it had not come to.
        """
        keyed = prompts.withColumn("prompt_key", F.sha2("prompt", 256)).dropDuplicates(["prompt_key"])
        settled = self.replies().where(F.col("parsed_ok") | (F.col("run_no") == run_no)).select("prompt_key")
        open_prompts = reread(self.spark, keyed.join(settled, "prompt_key", "left_anti"), run_folder(self.spark, "open-prompts"))
        count = open_prompts.count()
        parts = -(-count // self.calls_per_write)
        for part in range(parts):
            asked = open_prompts.where(F.pmod(F.xxhash64("prompt_key"), F.lit(parts)) == part)
            # Prompts are short and calls slow, so they are spread over all tasks whatever their size.
            replies = inf.model_replies(asked.repartition(self.spark.sparkContext.defaultParallelism), model, keep=("prompt_key",))
            kept = inf.parse_responses(replies).withColumn("run_no", F.lit(run_no))
            kept.select(self.spark.createDataFrame([], self.SCHEMA).columns).write.mode("append").parquet(self.path)
        return count

    def explanations(self) -> DataFrame:
        """Per violation: how often the model was asked, and the newest valid explanation with the run that got it."""
        valid_run = F.when(F.col("parsed_ok"), F.col("run_no"))
        return self.replies().groupBy("company_id", "rule_id", "violation_id").agg(
            F.count(F.lit(1)).alias("calls"), F.max(valid_run).alias("explained_in_run"),
            F.max_by("explanation", valid_run).alias("explanation"))


def explain_once(envelope: DataFrame, vocabulary: DataFrame, model: inf.ModelFn, store: ReplyStore, run_no: int) -> int:
    """Get an explanation for every distinct violation of ``envelope`` that has none yet; returns the number of calls.

    ``envelope`` is read twice, so it should be a written table.
    """
    distinct = envelope.dropDuplicates(["company_id", "rule_id", "violation_id"])
    return store.ask(inf.build_prompts(distinct, vocabulary), model, run_no)
