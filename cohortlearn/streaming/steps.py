"""The greedy next action after every step of every agent, kept current from a stream.

Each agent's observations live in Spark's state store, in blocks of an
episode's positions, each with the agent's Q-table after it. A late observation
changes the steps from its block on: those are learned again, until the table
comes out as it was. So a batch costs what it changes, not an agent's history.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from cohortlearn.operators.experience import ALPHA, GAMMA, N_ACTIONS, N_STATES
from cohortlearn.operators.qlearning import learn
from cohortlearn.session import DEFAULT_CONF, ship_package
from cohortlearn.sources.keyed import KeyedTable
from cohortlearn.streaming.jobs import read_stream, run_query

BLOCK = 1024  # positions of an episode in one state value; a checkpoint goes on with the size it began with

_OBSERVATION = np.dtype([("seq", "<i4"), ("state", "<i4"), ("action", "<i4"), ("reward", "<f8"), ("rewarded", "?")])
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class StepLearner(StatefulProcessor):
    """One agent's learner: takes observations in any order, any number of times, and returns steps that changed."""

    def __init__(self, alpha: float, gamma: float, n_states: int, n_actions: int, block: int):
        self.alpha, self.gamma, self.shape, self.block = alpha, gamma, (n_states, n_actions), block

    def init(self, handle) -> None:
        self.blocks = handle.getMapState("blocks", "episode_id long, block long", "observations binary, table binary")
        self.order = handle.getValueState("order", "places binary")

    def handleInputRows(self, key, rows, timerValues):
        known = np.frombuffer(self.order.get()[0], "<i8").reshape(-1, 2).tolist() if self.order.exists() else []
        places, touched = set(map(tuple, known)), set()
        for batch in rows:
            for place, new in batch.groupby(["episode_id", batch["seq"] // self.block]):
                place = tuple(map(int, place))
                if not self._add(place, new, place in places):
                    continue
                places.add(place)
                touched.add(place)
                if (new["seq"] % self.block == 0).any():  # it also ends a step of the block before
                    touched.add((place[0], place[1] - 1))
        touched &= places
        if touched:
            order = sorted(places)
            if len(order) > len(known):
                self.order.update((np.array(order, "<i8").tobytes(),))
            yield from self._learn_again(key[0], order, touched)

    def _add(self, place: tuple[int, int], new: pd.DataFrame, exists: bool) -> bool:
        """Put observations into a block; False if it held them all."""
        held, table = self.blocks.getValue(place) if exists else (b"", b"")
        held = np.frombuffer(held, _OBSERVATION)
        new = new.drop_duplicates("seq")
        new = new[~new["seq"].isin(held["seq"])]
        if new.empty:
            return False
        added = np.empty(len(new), _OBSERVATION)
        for name in _OBSERVATION.names:
            added[name] = new[name].to_numpy()
        self.blocks.updateValue(place, (np.sort(np.concatenate([held, added]), order="seq").tobytes(), table))
        return True

    def _learn_again(self, agent: int, order: list[tuple[int, int]], touched: set):
        at = bisect_left(order, min(touched))
        table = np.zeros(self.shape)
        if at:
            table = np.frombuffer(self.blocks.getValue(order[at - 1])[1]).reshape(self.shape).copy()
        changed, left = False, len(touched)
        for i in range(at, len(order)):
            place = order[i]
            held, before = self.blocks.getValue(place)
            if changed or place in touched:
                seen = np.frombuffer(held, _OBSERVATION)
                following = (place[0], place[1] + 1)
                if order[i + 1:i + 2] == [following]:
                    seen = np.append(seen, np.frombuffer(self.blocks.getValue(following)[0], _OBSERVATION)[:1])
                yield self._steps(agent, place[0], seen, table)
                changed = table.tobytes() != before
                self.blocks.updateValue(place, (held, table.tobytes()))
            else:
                table = np.frombuffer(before).reshape(self.shape).copy()
            left -= place in touched
            if not changed and not left:
                return

    def _steps(self, agent: int, episode: int, seen: np.ndarray, table: np.ndarray) -> pd.DataFrame:
        here, there = seen[:-1], seen[1:]
        n_states, n_actions = self.shape
        valid = ((there["seq"] == here["seq"] + 1) & there["rewarded"]
                 & (here["state"] >= 0) & (here["state"] < n_states)
                 & (there["state"] >= 0) & (there["state"] < n_states)
                 & (here["action"] >= 0) & (here["action"] < n_actions))
        here, there = here[valid], there[valid]
        q_after, next_action = learn(table, here["state"], here["action"], there["reward"], there["state"],
                                     self.alpha, self.gamma)
        return pd.DataFrame({"agent_id": agent, "episode_id": episode, "seq": here["seq"], "q_after": q_after,
                             "next_action": next_action})


def maintain_steps(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                   max_files_per_trigger: int | None = None, alpha: float = ALPHA,
                   gamma: float = GAMMA, block: int = BLOCK) -> DataFrame:
    """Keep one current row per step in the table ``out_dir/steps`` from an observation stream.

    Returns ``agent_id, episode_id, seq, q_after, next_action``. A batch that
    runs again after a failure starts from the state before it and writes the
    same version of the table.
    """
    ship_package(spark)
    steps = KeyedTable(spark, f"{out_dir}/steps", ["episode_id", "seq"], {"agent_id": "max", "current": "max"})
    unknown = F.lit(-1)
    observations = read_stream(spark, source, "agent_observations", max_files_per_trigger).select(
        "agent_id", "episode_id", "seq", F.coalesce("state", unknown).alias("state"),
        F.coalesce("action", unknown).alias("action"), F.coalesce("reward", F.lit(0.0)).alias("reward"),
        F.col("reward").isNotNull().alias("rewarded"))
    learned = observations.groupBy("agent_id").transformWithStateInPandas(
        StepLearner(alpha, gamma, N_STATES, N_ACTIONS, block),
        "agent_id long, episode_id long, seq int, q_after double, next_action int", "Update", "None")

    def update(batch: DataFrame, batch_id: int) -> None:
        # The value of the latest batch is the greatest by its number.
        current = F.struct(F.lit(batch_id).alias("batch"), "q_after", "next_action")
        steps.merge(batch.select("agent_id", "episode_id", "seq", current.alias("current")), batch_id)

    provider = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, DEFAULT_CONF[_STATE_STORE])  # the only one that holds maps
    try:
        run_query(learned.writeStream.outputMode("update").foreachBatch(update), f"{out_dir}/_checkpoints/steps", once)
    finally:
        spark.conf.set(_STATE_STORE, provider)
    return steps.read().select("agent_id", "episode_id", "seq", "current.q_after", "current.next_action")
