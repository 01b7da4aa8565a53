"""Attribute conversions to channels by their removal effect in a Markov chain of user journeys.

Spark aggregates all journeys into channel transition counts. This leaves a small matrix per
account, with one row per channel regardless of traffic volume, which is solved exactly. When an
account has very many channels, most have few transitions, so those are first eliminated one by one.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, row_number

# Serialize the solver with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN_CHANNEL = "(not set)"
MOST_MATRIX_CHANNELS = 3_000
# Processing one transition in Python takes about as long as processing this many matrix cells.
CELLS_PER_MOVE = 1_500
START, WIN = 0, -1

_EFFECT_SCHEMA = "account_id string, channel string, journeys bigint, removal_effect double, won double"


def count_journey_transitions(sessions: DataFrame) -> DataFrame:
    """Count each account's transitions from `origin` (null at the journey start) to `channel`.

    A journey is a user's sessions up to and including their first conversion. `moves` counts all
    transitions, `wins` those that converted, and `first_visits` a journey's first visit to a channel.
    """
    user_window = Window.partitionBy("account_id", "user_id").orderBy("session_no")
    user_channel_window = Window.partitionBy(
        "account_id", "user_id", "channel"
    ).orderBy("session_no")
    has_conversion = col("conversions") > 0
    prior_conversions = count_if(has_conversion).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("channel", coalesce("channel", lit(UNKNOWN_CHANNEL)))
        .withColumns(
            {
                "origin": lag("channel").over(user_window),
                "earlier_wins": prior_conversions,
            }
        )
        .filter("earlier_wins = 0")
        .withColumn("first_visit", row_number().over(user_channel_window) == 1)
        .groupBy("account_id", "origin", "channel")
        .agg(
            count("*").alias("moves"),
            count_if(has_conversion).alias("wins"),
            count_if("first_visit").alias("first_visits"),
        )
    )


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Distribute credit for each account's converted journeys across its channels.

    A channel's `removal_effect` is the fraction of conversion probability lost if entering that
    channel ends the journey. Accounts with no converted journeys are omitted.
    """
    account_window = Window.partitionBy("account_id")
    effect = col("removal_effect")
    return (
        count_journey_transitions(sessions)
        .withColumn("won", F.sum("wins").over(account_window))
        .filter("won > 0")
        .groupBy("account_id")
        .applyInArrow(_compute_removal_effects, _EFFECT_SCHEMA)
        .withColumn("credit", col("won") * effect / F.sum(effect).over(account_window))
        .drop("won")
    )


def _compute_removal_effects(moves: pa.Table) -> pa.Table:
    """Compute removal effects for one account. State 0 is the start; the others are channels."""
    channel_names = [None, *sorted(set(moves["channel"].to_pylist()))]
    state_ids = {channel: index for index, channel in enumerate(channel_names)}
    origins, targets = (
        np.array([state_ids[channel] for channel in moves[col_name].to_pylist()])
        for col_name in ("origin", "channel")
    )
    counts = moves["moves"].to_numpy()
    conversions = np.bincount(targets, moves["wins"].to_numpy(), len(state_ids))
    journeys = np.bincount(targets, moves["first_visits"].to_numpy(), len(state_ids))
    outgoing_counts = np.bincount(targets, counts, len(state_ids))
    outgoing_counts[0] = counts[origins == 0].sum()
    transition_probs = dict(
        zip(zip(origins.tolist(), targets.tolist()), counts / outgoing_counts[origins])
    )
    transition_probs |= {
        (int(state), WIN): conversions[state] / outgoing_counts[state]
        for state in np.flatnonzero(conversions)
    }

    effects = _MarkovChain(transition_probs).removal_effects()
    channel_states = range(1, len(state_ids))
    return pa.table(
        {
            "account_id": pa.repeat(moves["account_id"][0], len(channel_states)),
            "channel": pa.array(channel_names[1:], moves["channel"].type),
            "journeys": journeys[1:].astype("int64"),
            "removal_effect": np.clip(
                [effects.get(state, 0.0) for state in channel_states], 0, 1
            ),
            "won": np.full(len(channel_states), conversions.sum()),
        }
    )


class _MarkovChain:
    """The states that can reach a conversion, with the transition probabilities between them.

    All other states are pruned so that rounding errors cannot give them credit.
    """

    def __init__(self, transition_probs: dict[tuple[int, int], float]):
        incoming = defaultdict(dict)
        for (origin, target), prob in transition_probs.items():
            incoming[target][origin] = float(prob)
        self.into = {}
        self.out_of = defaultdict(dict)
        stack = [WIN]
        while stack:
            if (state := stack.pop()) not in self.into:
                self.into[state] = incoming[state]
                stack += incoming[state]
                for origin, prob in incoming[state].items():
                    self.out_of[origin][state] = prob

    def removal_effects(self) -> dict[int, float]:
        """Return each state's removal effect: the fraction of conversions that pass through it.

        The probability lost by removing a state is that of ever reaching it times that of converting
        from it. Both follow from the expected visit counts (the fundamental matrix), computed by one
        matrix inversion for the states left after elimination and by back substitution for the
        eliminated states (Erisman and Tinney, 1975).
        """
        eliminated = self._eliminate()
        state_index = {state: index for index, state in enumerate(self.into)}
        transition_matrix = np.zeros((len(state_index), len(state_index)))
        for target, origins in self.into.items():
            transition_matrix[
                [state_index[origin] for origin in origins], state_index[target]
            ] = list(origins.values())
        fundamental_matrix = np.linalg.inv(np.eye(len(state_index)) - transition_matrix)
        derived_visits = {}

        def get_visits(origin: int, target: int) -> float:
            visits = derived_visits.get((origin, target))
            return (
                fundamental_matrix[state_index[origin], state_index[target]]
                if visits is None
                else visits
            )

        for state, visits_per_entry, incoming, outgoing in reversed(eliminated):
            for other in {*incoming, WIN}:
                derived_visits[state, other] = visits_per_entry * sum(
                    p * get_visits(n, other) for n, p in outgoing.items()
                )
            for other in {*outgoing, START}:
                derived_visits[other, state] = visits_per_entry * sum(
                    get_visits(other, n) * p for n, p in incoming.items()
                )
            derived_visits[state, state] = visits_per_entry * (
                1 + sum(get_visits(state, n) * p for n, p in incoming.items())
            )

        states = {*state_index, *(state for state, *_ in eliminated)}
        conversion_probs = {
            n: get_visits(START, n) / get_visits(n, n) * get_visits(n, WIN)
            for n in states
        }
        return {
            state: prob / get_visits(START, WIN)
            for state, prob in conversion_probs.items()
        }

    def _eliminate(self) -> list[tuple[int, float, dict, dict]]:
        """Eliminate the lowest-degree states until a dense solve is cheaper and within the size limit.

        Returns each eliminated state with its expected visits per entry and its incoming and
        outgoing transitions.
        """

        def elimination_cost(state: int) -> int:
            return len(self.into[state]) * len(self.out_of[state])

        eliminated = []
        queue = sorted(
            (elimination_cost(n), n) for n in self.into.keys() - {START, WIN}
        )
        while queue:
            queued_cost, state = heapq.heappop(queue)
            if elimination_cost(state) > queued_cost:
                heapq.heappush(queue, (elimination_cost(state), state))
                continue
            if (
                len(queue) < MOST_MATRIX_CHANNELS
                and elimination_cost(state) * CELLS_PER_MOVE > len(queue) ** 2
            ):
                break
            incoming = self.into.pop(state)
            outgoing = self.out_of.pop(state)
            incoming.pop(state, None)
            visits_per_entry = 1 / (1 - outgoing.pop(state, 0.0))
            for target in outgoing:
                del self.into[target][state]
            for origin, in_prob in incoming.items():
                transitions = self.out_of[origin]
                del transitions[state]
                for target, out_prob in outgoing.items():
                    transitions[target] = (
                        transitions.get(target, 0.0)
                        + in_prob * visits_per_entry * out_prob
                    )
                    self.into[target][origin] = transitions[target]
            eliminated.append((state, visits_per_entry, incoming, outgoing))
        return eliminated
