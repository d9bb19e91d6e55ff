"""Structured Streaming jobs over folders of arriving Parquet files.

Every job reads its sources with ``readStream`` and a fixed schema, keeps its
progress in a checkpoint folder and writes through an exactly-once sink:

* the typed event table is a file sink (Spark's commit log names the files
  of each batch, so a restarted query neither loses nor repeats a batch);
* keyed tables are merged in ``foreachBatch`` as a new version numbered by
  the batch id (:class:`~cohortlearn.sources.keyed.KeyedTable`), so a batch
  that is run again after a failure rewrites the same version.

Exact repeats are removed by streaming de-duplication, whose keys are kept in
the state store between batches and across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.functions import parse_day
from cohortlearn.operators import experience as ex
from cohortlearn.operators import features as fx
from cohortlearn.sources.keyed import KeyedTable
from cohortlearn.sources.tables import RAW_SCHEMAS
from cohortlearn.sources.typed import type_events

EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value",
                 "recorded_at"]
OBSERVATION_KEY = ["episode_id", "seq"]


def _stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file source accepts it.

    The file source watches folders; a single file is given as a glob that
    matches only that file (its last character as a one-letter class).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``path`` with ``table``'s raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def run_query(writer, checkpoint: str, once: bool) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def row_digest(columns: list[str], floating: tuple[str, ...] = ()) -> F.Column:
    """SHA-256 of a row's values, equal exactly when the values are equal.

    The de-duplication state then keeps 32 bytes per distinct row instead of
    the row itself (descriptions can be thousands of characters). Fields are
    written as JSON with their names, so a NULL in one column never looks
    like a NULL in another; adding ``0.0`` to the ``floating`` columns makes
    negative zero equal to zero, as SQL equality does.
    """
    def canonical(name: str) -> F.Column:
        col = F.col(name)
        return (col + F.lit(0.0)).alias(name) if name in floating else col.alias(name)
    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[canonical(c) for c in columns]), micros), 256)


def ingest_events(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the distinct typed events arriving at ``source`` to ``out_dir/events``.

    Rows with an invalid day go to ``out_dir/quarantine`` as they came. Rows
    equal in all six typed columns (NULL equal to NULL) are written once,
    whichever batches they arrive in. With ``once`` the query processes what
    has arrived and stops; otherwise it keeps running. Returns the table.
    """
    raw = read_stream(spark, source, "patient_events", max_files_per_trigger)
    checked = type_events(raw)
    keyed = checked.rows.withColumn("_row_key", row_digest(EVENT_COLUMNS, ("value",)))
    run_query(keyed.dropDuplicates(["_row_key"]).drop("_row_key").writeStream.format("parquet")
         .option("path", f"{out_dir}/events"), f"{out_dir}/_checkpoints/events", once)
    run_query(checked.quarantine.writeStream.format("parquet")
         .option("path", f"{out_dir}/quarantine"), f"{out_dir}/_checkpoints/quarantine", once)
    return spark.read.parquet(f"{out_dir}/events")


def index_date_table(spark: SparkSession, path: str) -> KeyedTable:
    """Per patient: latest valid event day and earliest valid death day."""
    return KeyedTable(spark, path, ["patient_id"],
                      {"last_event_date": "max", "outcome_date": "min"})


def index_dates_of(table: KeyedTable, horizon_days: int = fx.HORIZON_DAYS) -> DataFrame:
    """Index date per patient: outcome minus the horizon, else the last event day."""
    return table.read().select(
        "patient_id",
        F.coalesce(F.date_sub("outcome_date", horizon_days), F.col("last_event_date"))
        .alias("index_date"))


def maintain_index_dates(spark: SparkSession, events_source: str, deaths_source: str,
                         out_dir: str, once: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``out_dir/table`` current from event and death streams; returns index dates.

    Both streams become ``(patient_id, event day, death day)`` rows; each
    batch is reduced to one row per patient and merged with ``max``/``min``,
    which neither order nor repetition changes.
    """
    events = read_stream(spark, events_source, "patient_events", max_files_per_trigger)
    deaths = read_stream(spark, deaths_source, "mortality_events", max_files_per_trigger)
    days = events.select("patient_id", parse_day(F.col("event_date")).alias("last_event_date"),
                         F.lit(None).cast("date").alias("outcome_date")) \
        .where(F.col("last_event_date").isNotNull())
    deaths_days = deaths.select("patient_id", F.lit(None).cast("date").alias("last_event_date"),
                                parse_day(F.col("death_date")).alias("outcome_date")) \
        .where(F.col("outcome_date").isNotNull())
    table = index_date_table(spark, f"{out_dir}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        reduced = batch.groupBy("patient_id").agg(
            F.max("last_event_date").alias("last_event_date"),
            F.min("outcome_date").alias("outcome_date"))
        table.merge(reduced, version=batch_id)

    run_query(days.unionByName(deaths_days).writeStream.foreachBatch(merge),
         f"{out_dir}/_checkpoints/index_dates", once)
    return index_dates_of(table)


def _new_observations(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None) -> DataFrame:
    log = read_stream(spark, source, "agent_observations", max_files_per_trigger)
    return log.dropDuplicates(OBSERVATION_KEY)


def _store_batch(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Write a batch's new observations as partition ``batch=<id>`` of the store."""
    part = f"{store}/batch={batch_id}"
    batch.write.mode("overwrite").parquet(part)
    return batch.sparkSession.read.parquet(part)


def _replace_agents(spark: SparkSession, path: str, version: int, fresh: DataFrame,
                    agents: DataFrame) -> None:
    """Write ``version`` of a per-agent table: earlier rows of other agents plus ``fresh``."""
    table = KeyedTable(spark, path, [], {})
    base = table.read(below=version)
    rows = fresh
    if base is not None:
        rows = base.join(agents, "agent_id", "left_anti").unionByName(fresh)
    rows.write.mode("overwrite").parquet(f"{path}/v={version:012d}")


def maintain_agent_models(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each agent's transition and reward model current from an observation stream.

    Each observation is kept once (streaming de-duplication on episode and
    position) in an observation store partitioned by batch. A batch then
    rebuilds the models of the agents it touched from their stored
    observations, because the reward model weights transitions by their
    replay order and a late observation can fall anywhere in it; other
    agents' rows are carried over unchanged. Returns ``agent_id, state,
    action, n, r_model, successor``.
    """
    store = f"{out_dir}/observations"
    models = f"{out_dir}/models"

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = _store_batch(batch, batch_id, store)
        agents = stored.select("agent_id").distinct()
        history = spark.read.parquet(store).drop("batch").join(agents, "agent_id", "left_semi")
        fresh = agent_models(history)
        _replace_agents(spark, models, batch_id, fresh, agents)

    run_query(_new_observations(spark, source, max_files_per_trigger)
         .writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/models", once)
    return KeyedTable(spark, models, [], {}).read()


def agent_models(log: DataFrame) -> DataFrame:
    """``agent_id, state, action, n, r_model, successor`` from an observation log.

    The transitions are written once, as both models read them.
    """
    from cohortlearn.session import materialise
    trans = materialise(ex.transitions(log), "stream-transitions")
    by = ["agent_id"]
    rewards = ex.reward_model(trans, by)
    succ = ex.successors(ex.transition_probs(trans, by), by)
    return rewards.join(succ.select("agent_id", "state", "action", "successor"),
                        ["agent_id", "state", "action"])


def _newest_step(steps: DataFrame) -> DataFrame:
    """The last ``(episode_id, seq)`` of each agent's steps."""
    return steps.groupBy("agent_id").agg(F.max(F.struct("episode_id", "seq")).alias("_m")) \
        .select("agent_id", "_m.episode_id", "_m.seq")


def _previous(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    """The newest version of a per-agent table below ``version``, or an empty one."""
    found = KeyedTable(spark, path, [], {}).read(below=version)
    return found if found is not None else spark.createDataFrame([], schema)


def maintain_q_tables(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                      max_files_per_trigger: int | None = None,
                      alpha: float = ex.ALPHA, gamma: float = ex.GAMMA) -> DataFrame:
    """Keep each agent's Q-table current from an observation stream.

    Each observation is kept once in a store partitioned by batch. The
    learner state of every agent (its Q cells and the last step applied, in
    ``(episode_id, seq)`` order) is a versioned table written with each
    batch, so a restart continues from the last completed batch. A batch
    applies only the steps its observations complete, in one sorted stream
    after each agent's saved cells, and writes the value after each
    step and the greedy next action to ``out_dir/steps``. A step that lands
    at or before an agent's last applied step (a late observation) would
    change the order, so that agent alone is replayed from its stored
    experience. Returns ``agent_id, state, action, q``.
    """
    from cohortlearn.operators import qlearning as ql
    from cohortlearn.session import ship_package
    store = f"{out_dir}/observations"
    tables, fronts = f"{out_dir}/q", f"{out_dir}/frontier"
    q_schema = "agent_id long, state int, action int, q double"
    front_schema = "agent_id long, episode_id long, seq int"
    ship_package(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = _store_batch(batch, batch_id, store)
        keys = stored.select("episode_id", "seq")
        history = spark.read.parquet(store).drop("batch")
        touched = history.join(keys.select("episode_id").distinct(), "episode_id", "left_semi")
        marks = keys.select("episode_id", F.col("seq").alias("_k")).unionByName(
            keys.select("episode_id", (F.col("seq") - 1).alias("_k"))).distinct()
        trans = ex.transitions(touched)
        fresh = trans.join(marks, (trans["episode_id"] == marks["episode_id"])
                           & (trans["seq"] == marks["_k"]), "left_semi").persist()
        q_prev = _previous(spark, tables, batch_id, q_schema)
        front_prev = _previous(spark, fronts, batch_id, front_schema)
        last = front_prev.select("agent_id", F.col("episode_id").alias("_fe"),
                                 F.col("seq").alias("_fs"))
        behind = (F.col("episode_id") < F.col("_fe")) | (
            (F.col("episode_id") == F.col("_fe")) & (F.col("seq") <= F.col("_fs")))
        replayed = fresh.join(last, "agent_id").where(behind).select("agent_id").distinct()
        continued = fresh.join(replayed, "agent_id", "left_anti")

        saved = q_prev.join(continued.select("agent_id").distinct(), "agent_id", "left_semi")
        steps_c = ql.continue_steps(continued, saved, alpha, gamma).persist()
        cells_c = steps_c.groupBy("agent_id", "state", "action").agg(
            F.max_by("q_after", F.struct("episode_id", "seq")).alias("q"))
        own = spark.read.parquet(store).drop("batch").join(replayed, "agent_id", "left_semi")
        own_trans = ex.transitions(own)
        q_r = ql.replay_q(own_trans)
        steps_r = ql.replay_steps(own_trans)

        changed = continued.select("agent_id").unionByName(replayed).distinct()
        q_next = (q_prev.join(replayed, "agent_id", "left_anti")
                  .join(cells_c, ["agent_id", "state", "action"], "left_anti")
                  .unionByName(cells_c).unionByName(q_r))
        q_next.write.mode("overwrite").parquet(f"{tables}/v={batch_id:012d}")
        front_next = (front_prev.join(changed, "agent_id", "left_anti")
                      .unionByName(_newest_step(continued)).unionByName(_newest_step(own_trans)))
        front_next.write.mode("overwrite").parquet(f"{fronts}/v={batch_id:012d}")
        (steps_c.drop("state", "action").unionByName(steps_r)
         .write.mode("overwrite").parquet(f"{out_dir}/steps/batch={batch_id}"))
        steps_c.unpersist()
        fresh.unpersist()

    run_query(_new_observations(spark, source, max_files_per_trigger)
         .writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/q", once)
    return KeyedTable(spark, tables, [], {}).read()
