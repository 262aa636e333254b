"""Expand submitted search spaces into numbered candidates.

A candidate number is a mixed-radix encoding of its parameter choices. Grids can therefore be
processed in *slices* of consecutive numbers: a large grid is distributed across many tasks, and
individual candidates can be decoded without expanding the full grid.
"""

from collections.abc import Collection, Hashable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from featuresweep.sources.tables import create_literal_dataframe

CANDIDATES_PER_SLICE = 1024

# Maps each parameter (a name or a Spark ML ``Param``) to its choices.
Grid = Mapping[Hashable, Sequence]

_PARAMETERS_EXPR = """
transform(array_sort(array_distinct(array_compact(grid.param))),
          name -> element_at(filter(grid, entry -> entry.param = name), -1)) AS parameters"""

_STRIDES_EXPR = """
transform(parameters, (_, i) -> aggregate(slice(parameters, i + 2, size(parameters)), 1L,
                                          (n, later) -> n * size(later.choices))) AS strides"""

_CHOICES_EXPR = """
zip_with(parameters, strides, (p, stride) -> struct(
  p.param AS param,
  p.choices[int(pmod((candidate_no - grid_start) DIV stride, size(p.choices)))] AS choice))
AS choices"""

_PARAMS_TEXT_EXPR = """
array_join(transform(choices, c -> concat(c.param, '=', coalesce(c.choice, 'None'))), ', ')
AS params"""


def expand_grids(grids: Grid | Sequence[Grid]) -> list[dict]:
    """Expand in-memory grids into parameter combinations, in the same order as ``candidates``."""
    return [
        dict(zip(keys, choices))
        for grid in ([grids] if isinstance(grids, Mapping) else grids)
        for keys in [sorted(grid, key=_get_param_name)]
        for choices in product(*map(grid.get, keys))
    ]


def format_params(choices: Mapping) -> str:
    """Format a candidate's parameters as comma-separated ``name=value`` pairs."""
    return ", ".join(
        f"{_get_param_name(key)}={value}" for key, value in choices.items()
    )


def build_candidate_table(
    spark: SparkSession, grid: Grid, int_params: Collection[str] = ()
) -> DataFrame:
    """Expand an in-memory numeric grid into ``candidate_no`` and one column per parameter."""
    rows = [
        (candidate_no, *choices.values())
        for candidate_no, choices in enumerate(expand_grids(grid))
    ]
    columns = [
        f"{n} {'int' if n in int_params else 'double'}"
        for n in sorted(map(_get_param_name, grid))
    ]
    return create_literal_dataframe(
        spark, rows, ", ".join(["candidate_no int", *columns])
    )


def candidates(spaces_df: DataFrame) -> DataFrame:
    """Return every candidate of every search, with its ``choices`` and formatted ``params``.

    Grids are numbered in list order. Within a grid, parameters are sorted by name and the last
    varies fastest. If a parameter name is duplicated, its last entry is used.
    """
    n_partitions = spaces_df.sparkSession.sparkContext.defaultParallelism
    slices_df = _build_grid_slices(spaces_df).repartition(
        n_partitions, "run_id", "slice_no"
    )
    candidates_df = slices_df.selectExpr(
        "*",
        f"""explode(sequence(int(greatest(grid_start, slice_no * {CANDIDATES_PER_SLICE})),
                             int(least(grid_end, (slice_no + 1) * {CANDIDATES_PER_SLICE}) - 1)))
            AS candidate_no""",
    )
    return _decode_candidates(
        candidates_df, ["run_id", "metric", "n_folds", "candidate_no"]
    )


def with_choices(df: DataFrame, spaces_df: DataFrame) -> DataFrame:
    """Add ``grid_no``, ``choices`` and ``params``, dropping candidates outside the run's grids."""
    slices_df = _build_grid_slices(spaces_df).drop("metric", "n_folds")
    joined_df = df.withColumn("slice_no", slice_no()).join(
        slices_df, ["run_id", "slice_no"]
    )
    in_range_df = joined_df.filter(
        "candidate_no >= grid_start AND candidate_no < grid_end"
    )
    return _decode_candidates(in_range_df, df.columns)


def slice_no() -> Column:
    """Return the number of the slice that contains ``candidate_no``."""
    return expr(f"candidate_no DIV {CANDIDATES_PER_SLICE}")


def _get_param_name(parameter: Hashable) -> str:
    return getattr(parameter, "name", parameter)


def _build_grid_slices(spaces_df: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("run_id").orderBy("grid_no")
    return (
        spaces_df.selectExpr(
            "run_id", "metric", "n_folds", "posexplode(grids) AS (grid_no, grid)"
        )
        .selectExpr("* EXCEPT (grid)", _PARAMETERS_EXPR)
        .filter("forall(parameters, p -> array_size(p.choices) > 0)")
        .selectExpr(
            "*",
            _STRIDES_EXPR,
            "aggregate(parameters, 1L, (n, p) -> n * size(p.choices)) AS n",
        )
        .withColumn("grid_end", F.sum("n").over(cumulative_window))
        .selectExpr("* EXCEPT (n)", "grid_end - n AS grid_start")
        .selectExpr(
            "*",
            f"""explode(sequence(grid_start DIV {CANDIDATES_PER_SLICE},
                                 (grid_end - 1) DIV {CANDIDATES_PER_SLICE})) AS slice_no""",
        )
    )


def _decode_candidates(df: DataFrame, keep_cols: list[str]) -> DataFrame:
    return df.selectExpr(*keep_cols, "grid_no", _CHOICES_EXPR).selectExpr(
        "*", _PARAMS_TEXT_EXPR
    )
