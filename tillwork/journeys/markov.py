"""Absorption probabilities of a Markov chain defined by transition counts.

Each transition has a ``src``, a ``dst``, a count in ``moves``, and ``conversions``. A null ``dst``
marks a terminal transition, and ``conversions`` counts how many of those converted.

Each state is solved independently, and blocks of states are distributed across tasks. A task holds
the distinct transitions and one state vector, so no dense transition matrix is built.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.numbers import safe_divide, zero_fill
from tillwork.operators.joins import null_safe_join, spread, union_all
from tillwork.operators.ranking import with_ranks
from tillwork.sources.scratch import materialize

# State vector indices of the absorbing states. Transient states start at index 2.
_CONVERTED, _LOST = 0, 1
_STATES_PER_BLOCK = 16
_BLOCKS_PER_PARTITION = 8
# Fraction of probability mass that stays in place each step, preventing periodic oscillation.
_SELF_LOOP_PROBABILITY = 0.2
_TOLERANCE = 1e-13
_EPSILON = 1e-15


def expected_conversions_by_state(transitions: DataFrame) -> DataFrame:
    """Compute the expected number of conversions passing through each ``src``, as ``through``.

    A converting path has exactly one last exit from each state it visits. The result is therefore
    the state's outbound count times its escape probability (converting without returning).
    """
    outbound = transitions.filter("src IS DISTINCT FROM dst")
    outbound_totals = outbound.groupBy("src").agg(F.sum("moves").alias("leaving"))
    states = with_ranks(
        materialize(outbound_totals.withColumn("lot", F.xxhash64("src"))), rank="lot"
    )
    states = states.selectExpr("src", "leaving", f"int(rank + {_LOST}) AS state")

    num_states = outbound_totals.count()
    num_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = min(
        num_states // _STATES_PER_BLOCK + 1, _BLOCKS_PER_PARTITION * num_partitions
    )
    block_ids = F.explode(F.sequence(F.lit(1), F.lit(num_blocks)))
    chain = F.sort_array(F.collect_list(F.struct("place", "inbound")))["inbound"]
    origins = F.sequence(
        F.col("block") + _LOST, F.lit(num_states + _LOST), F.lit(num_blocks)
    )
    escape_probs = (
        spread(
            _inbound_transitions(outbound, states).withColumn("block", block_ids),
            "block",
        )
        .groupBy("block")
        .agg(chain.alias("chain"))
        .select("chain", F.explode(origins).alias("state"))
        .select(
            "state", _escape_probability(F.col("chain"), F.col("state")).alias("escape")
        )
    )
    state_stats = materialize(escape_probs).join(states, "state")
    return state_stats.selectExpr("src", "leaving * escape AS through")


def _inbound_transitions(outbound: DataFrame, states: DataFrame) -> DataFrame:
    """Collect the source states and transition probabilities for each vector index (``place``)."""
    indexed = null_safe_join(outbound, states, ["src"])
    transient = null_safe_join(
        indexed, states.selectExpr("src AS dst", "state AS place"), ["dst"]
    )
    outcomes = F.expr(
        f"stack(2, {_CONVERTED}, conversions, {_LOST}, moves - conversions)"
    )
    terminal = indexed.filter("dst IS NULL").select(
        "state", "leaving", outcomes.alias("place", "moves")
    )
    entries = union_all(
        [
            transient.select(terminal.columns),
            terminal,
            states.selectExpr("state AS place"),
        ]
    )
    transition = F.when(
        F.col("moves") > 0,
        F.struct("state", safe_divide("moves", "leaving").alias("chance")),
    )
    return entries.groupBy("place").agg(
        F.sort_array(F.collect_list(transition)).alias("inbound")
    )


def _escape_probability(chain: Column, origin: Column) -> Column:
    """Compute the probability of converting from ``origin`` without returning to it.

    Probability mass is propagated until it is absorbed or returns. Once a step only rescales the
    transient mass (a quasi-stationary distribution), all later steps do too, so the remainder
    converts at the current rate. Cycles that take millions of transitions to exit therefore cost
    no more than short ones.
    """

    def propagate(mass_at: Callable[[Column], Column]) -> Column:
        def add_inflow(acc: Column, transition: Column) -> Column:
            return acc + transition["chance"] * mass_at(transition["state"])

        return F.transform(
            chain, lambda inbound: F.aggregate(inbound, F.lit(0.0), add_inflow)
        )

    def zero_absorbed(vector: Column) -> Column:
        return F.transform(
            vector, lambda x, i: F.when((i > _LOST) & (i != origin), x).otherwise(0)
        )

    def make_solver_state(mass: Column, converted: Column, result: Column) -> Column:
        return F.struct(
            mass.alias("mass"), converted.alias("converted"), result.alias("answer")
        )

    def initialize(flow: Column) -> Column:
        return make_solver_state(
            zero_absorbed(flow), flow[_CONVERTED], F.lit(None).cast("double")
        )

    def run_iteration(solver_state: Column) -> Column:
        mass = solver_state["mass"]

        def update_state(flow: Column, remaining: Column) -> Column:
            absorbed = flow[_CONVERTED] + flow[_LOST] + flow[origin]
            survival_rate = 1 - zero_fill(safe_divide(absorbed, remaining))
            residuals = F.zip_with(
                flow, mass, lambda new, old: F.abs(new - survival_rate * old)
            )
            residual_norm = _array_sum(zero_absorbed(residuals))
            has_converged = residual_norm <= F.greatest(
                _TOLERANCE * (1 - survival_rate), _EPSILON * remaining
            )
            estimate = solver_state["converted"] + remaining * zero_fill(
                safe_divide(flow[_CONVERTED], absorbed)
            )
            return make_solver_state(
                zero_absorbed(
                    F.zip_with(
                        flow,
                        mass,
                        lambda new, old: (1 - _SELF_LOOP_PROBABILITY) * new
                        + _SELF_LOOP_PROBABILITY * old,
                    )
                ),
                solver_state["converted"]
                + (1 - _SELF_LOOP_PROBABILITY) * flow[_CONVERTED],
                F.when(has_converged | (remaining < _TOLERANCE), estimate),
            )

        return F.zip_with(
            F.array(propagate(lambda state: mass[state])),
            F.array(_array_sum(mass)),
            update_state,
        )[0]

    initial_state = F.transform(
        F.array(propagate(lambda state: (state == origin).cast("double"))), initialize
    )[0]
    return _iterate_until_converged(initial_state, run_iteration)["answer"]


def _iterate_until_converged(
    initial_state: Column, step_fn: Callable[[Column], Column], depth: int = 6
) -> Column:
    """Emulate a while loop with nested 100-iteration folds that no-op once ``answer`` is set."""
    if not depth:
        return step_fn(initial_state)

    def iterate(state: Column, _: Column) -> Column:
        next_state = _iterate_until_converged(state, step_fn, depth - 1)
        return F.when(state["answer"].isNull(), next_state).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(100)), initial_state, iterate)


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)
