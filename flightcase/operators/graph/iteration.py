"""Fixed-point iteration for join-based graph algorithms."""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightcase.workspace import materialize, create_work_folder, release


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_iterations: int | None = None,
) -> DataFrame:
    """Apply ``step`` until no row is ``active`` or ``max_iterations`` is reached.

    Each state is materialized in the shared working folder and the previous one is released. This
    truncates the lineage, so plans stay short and a lost executor costs at most one iteration.
    """
    spark = state.sparkSession
    previous_folder = None
    for iteration in itertools.count():
        folder = create_work_folder(spark, "step")
        state = materialize(state, folder)
        if previous_folder:
            release(spark, previous_folder)
        if iteration == max_iterations or state.where("active").isEmpty():
            return state.drop("active")
        previous_folder, state = folder, step(state)
