"""Removal-effect attribution using a first-order Markov chain over session channels.

Each channel removal is a separate power iteration: probability mass propagates from the start
state along the observed transitions and is dropped on entering the removed channel, until the rest
is absorbed by the conversion or loss state. Removals are independent, so they are distributed
across tasks and vectorized in blocks. Channels are derived from URLs and can have high
cardinality, so the transition matrix is always kept as a sparse edge list.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.session_reports import has_purchase_rollup
from shoptrail.operators.sessions import GAP_MINUTES, roll_up_sessions
from shoptrail.session import materialize

# Channels are lower-case, so these state names cannot collide with a channel.
START = "START"
CONVERSION = "CONVERSION"
LOSS = "LOSS"

# Iteration stops once the unabsorbed probability falls to this fraction of the converted probability.
TOLERANCE = 1e-13
NEGLIGIBLE_PROBABILITY = 1e-25
# Block size (transitions x channel removals), chosen to fit the CPU cache.
BLOCK_CELLS = 1 << 18


def channel_transitions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Count transitions between states, up to each visitor's first converting session."""
    sessions = roll_up_sessions(
        events.filter(F.col("client_id").isNotNull()),
        {"converted": has_purchase_rollup()},
        gap_minutes,
    ).filter(F.col("session_start").isNotNull())
    # Sessions are separated by the inactivity gap, so the date range bounds even a bot's partition.
    path_window = Window.partitionBy("client_id", "block").orderBy("run")
    preceding = path_window.rowsBetween(Window.unboundedPreceding, -1)
    start_state = F.when(F.col("run") == 1, START)
    channel = F.col("channel")
    next_channel = F.lead(channel, 1, LOSS).over(path_window)
    next_state = F.when(F.col("converted"), CONVERSION).otherwise(next_channel)
    transitions = F.array(
        F.struct(start_state.alias("source"), channel.alias("target")),
        F.struct(channel.alias("source"), next_state.alias("target")),
    )
    return (
        sessions.select(
            transitions.alias("steps"),
            F.count_if("converted").over(preceding).alias("past"),
        )
        .filter(F.col("past") == 0)
        .select(F.inline("steps"))
        .filter(F.col("source").isNotNull())
        .groupBy("source", "target")
        .agg(F.count("*").alias("transitions"))
    )


def _conversion_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the conversion probability with (``base``) and ``without`` each ``channel``."""
    num_edges, num_states = edges.agg(F.count("*"), F.count_distinct("source")).first()
    num_blocks = math.ceil(num_edges * num_states / BLOCK_CELLS)
    num_tasks = max(
        1, min(num_blocks, edges.sparkSession.sparkContext.defaultParallelism)
    )

    def evaluate_removals(chain: pa.Table) -> pa.Table:
        states = pa.array([START, CONVERSION, LOSS], chain["source"].type)
        states = pa.chunked_array([states, *chain["source"].sort().chunks]).unique()
        task_channels = np.arange(3 + chain["task"][0].as_py(), len(states), num_tasks)
        chain = chain.sort_by([("target", "ascending"), ("source", "ascending")])
        source, target = (
            pc.index_in(chain[name], states).to_numpy() for name in ("source", "target")
        )
        offsets = np.flatnonzero(np.diff(target, prepend=-1))
        weight = chain["weight"].to_numpy()

        def propagate(removed: np.ndarray) -> np.ndarray:
            state_probs = np.zeros((len(removed), len(states)))
            converted = np.zeros(len(removed))
            state_probs[:, 0] = 1
            while np.any(
                state_probs.sum(axis=1) > TOLERANCE * converted + NEGLIGIBLE_PROBABILITY
            ):
                inflow = np.add.reduceat(
                    state_probs.take(source, axis=1) * weight, offsets, axis=1
                )
                state_probs[:, target[offsets]] = inflow
                converted += state_probs[:, 1]
                state_probs[:, :3] = state_probs[np.arange(len(removed)), removed] = 0
            return converted

        # START has no incoming transitions, so removing it is a no-op that gives the baseline.
        base_probs = np.repeat(propagate(np.zeros(1, int)), len(task_channels))
        blocks = np.array_split(
            task_channels, max(1, min(len(task_channels), num_blocks // num_tasks))
        )
        removal_probs = np.concatenate([propagate(block) for block in blocks])
        return pa.table(
            {
                "channel": states.take(task_channels),
                "base": base_probs,
                "without": removal_probs,
            }
        )

    return (
        edges.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))))
        .repartitionByRange(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(evaluate_removals, "channel string, base double, without double")
    )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each channel's relative drop in conversion probability on removal, and its credit share."""
    # Self-loops slow convergence but do not change the absorption probabilities.
    edges = transitions.filter(F.col("source") != F.col("target"))
    weight = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("source")
    )
    weighted_edges = materialize(
        edges.select("source", "target", weight.alias("weight"))
    )

    probabilities = materialize(_conversion_probabilities(weighted_edges))
    base = F.col("base")
    probability_drop = F.greatest(base - F.col("without"), F.lit(0.0))
    return probabilities.select(
        "channel",
        base.alias("base_probability"),
        (base - probability_drop).alias("probability_without"),
        F.try_divide(probability_drop, base).alias("removal_effect"),
        F.try_divide(
            probability_drop, probabilities.agg(F.sum(probability_drop)).scalar()
        ).alias("credit_share"),
    )


def markov_attribution(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Compute channel removal effects from visitors' paths to their first purchase."""
    return removal_effects(channel_transitions(events, gap_minutes))
