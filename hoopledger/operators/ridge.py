"""Sparse ridge regression for many independent problems, with any number of unknowns.

MLlib holds a model's coefficients on one machine, but ratings have one coefficient per team or player and season,
so here the coefficients stay in a DataFrame. The normal equations are solved by conjugate gradients with diagonal
preconditioning, using the Chronopoulos and Gear (1989) variant so that each iteration writes its vectors only once.
All eigenvalues are at least the penalty, so the error in each coefficient is bounded by ``|residual| / penalty``.

Each distributed iteration shuffles partial sums, up to one per term. Problems of bounded size can instead be solved
in memory within a single task: their terms are then shuffled once, regardless of the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopledger.operators.joins import HOT_KEY_ROWS, union_all
from hoopledger.scratch import cached, write_scratch_table

# A problem with this many terms needs about half a gigabyte of task memory.
MAX_TERMS_PER_TASK = 12_000_000

_MAX_ITERATIONS = 10_000
_TERM_BATCH_SIZE = 2**20


def fit_ridge(
    terms: DataFrame,
    problem_col: str,
    penalty: float,
    tolerance: float,
    slice_terms: int = HOT_KEY_ROWS,
    task_terms: int = 0,
) -> DataFrame:
    """Minimise ``sum((target - sum(weight * coefficient)) ** 2) + penalty * sum(coefficient ** 2)`` per problem.

    ``terms`` has one row per ``problem_col``, ``equation`` and ``unknown``, all non-null, with its ``weight`` and the
    equation's ``target``. It is read more than once, so it should be stored or checkpointed. The result has the
    problem column, ``unknown`` and its ``coefficient``, within ``tolerance`` of the exact solution.

    A problem with up to ``task_terms`` terms is solved within a single task. The terms of larger problems are
    partitioned once by unknown and once by equation, with hot keys salted into slices of about ``slice_terms`` terms.
    After that only vectors are shuffled. Each problem has its own step size and stops iterating once it converges.
    """
    if not task_terms:
        return _solve_distributed(terms, problem_col, penalty, tolerance, slice_terms)
    large_problems = write_scratch_table(
        terms.groupBy(problem_col).count().filter(F.col("count") > task_terms)
    )
    if large_problems.isEmpty():
        return _solve_per_task(terms, problem_col, penalty, tolerance)
    small_terms, large_terms = (
        terms.join(F.broadcast(large_problems), problem_col, how)
        for how in ("anti", "semi")
    )
    large_coefficients = _solve_distributed(
        large_terms, problem_col, penalty, tolerance, slice_terms
    )
    return large_coefficients.unionByName(
        _solve_per_task(small_terms, problem_col, penalty, tolerance)
    )


def _solve_per_task(
    terms: DataFrame, problem_col: str, penalty: float, tolerance: float
) -> DataFrame:
    def solve(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        equations = {}
        unknowns = {}
        chunks = []
        residual = np.zeros(0)
        for table in _rebatch(batches):
            rows = _index_names(table["equation"], equations)
            columns = _index_names(table["unknown"], unknowns)
            weights = np.array(table["weight"])
            name_type = table["unknown"].type
            chunks.append((rows, columns, weights))
            residual = np.pad(residual, (0, len(unknowns) - len(residual)))
            residual += np.bincount(
                columns, weights * np.asarray(table["target"]), len(unknowns)
            )
        coefficients = _solve_conjugate_gradient(
            chunks, len(equations), residual, penalty, tolerance
        )
        result = [
            pa.repeat(key[0], len(unknowns)),
            pa.array(list(unknowns), name_type),
            pa.array(coefficients),
        ]
        yield pa.record_batch(result, names=[problem_col, "unknown", "coefficient"])

    schema = (
        StructType([terms.schema[problem_col], terms.schema["unknown"]])
        .add("coefficient", "double")
        .toNullable()
    )
    numeric_cols = [F.col(name).cast("double") for name in ("weight", "target")]
    return (
        terms.select(problem_col, "equation", "unknown", *numeric_cols)
        .groupBy(problem_col)
        .applyInArrow(solve, schema)
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of about ``_TERM_BATCH_SIZE`` rows, to avoid holding the names of all terms in memory at once."""
    buffer, row_count = [], 0
    for batch in batches:
        if row_count >= _TERM_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
        buffer.append(batch)
        row_count += len(batch)
    yield pa.Table.from_batches(buffer)


def _index_names(names: pa.ChunkedArray, name_to_index: dict) -> np.ndarray:
    """Return the index of each name, adding unseen names to ``name_to_index`` in place."""
    encoded = names.combine_chunks().dictionary_encode()
    indices = [
        name_to_index.setdefault(name, len(name_to_index))
        for name in np.asarray(encoded.dictionary).tolist()
    ]
    return np.array(indices, np.int32)[np.asarray(encoded.indices)]


def _solve_conjugate_gradient(
    chunks: list[tuple[np.ndarray, ...]],
    num_equations: int,
    residual: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Solve one problem in memory, given its terms as ``chunks`` of equation indices, unknown indices and weights."""
    size = len(residual)
    diagonal = penalty + sum(
        np.bincount(columns, weights**2, size) for _, columns, weights in chunks
    )
    coefficients, direction, last_energy = np.zeros(size), np.zeros(size), np.inf
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= tolerance * penalty:
            return coefficients
        gradient = residual / diagonal
        energy = residual @ gradient
        direction = gradient + energy / last_energy * direction
        fitted = sum(
            np.bincount(rows, weights * direction[columns], num_equations)
            for rows, columns, weights in chunks
        )
        image = sum(
            np.bincount(columns, weights * fitted[rows], size)
            for rows, columns, weights in chunks
        )
        image += penalty * direction
        step = energy / (direction @ image)
        coefficients = coefficients + step * direction
        residual = residual - step * image
        last_energy = energy
    raise ArithmeticError("Ridge regression did not converge.")


def _solve_distributed(
    terms: DataFrame,
    problem_col: str,
    penalty: float,
    tolerance: float,
    slice_terms: int,
) -> DataFrame:
    weight = F.col("weight")
    diagonal = F.sum(weight * weight) + penalty
    residual = F.sum(weight * F.col("target"))
    unknowns = _assign_indices(
        terms,
        problem_col,
        "unknown",
        slice_terms,
        diagonal.alias("diagonal"),
        residual.alias("residual"),
    )
    equations = _assign_indices(terms, problem_col, "equation", slice_terms)
    matrix = write_scratch_table(
        terms.join(unknowns, [problem_col, "unknown"])
        .join(equations, [problem_col, "equation"])
        .select(
            "unknown_no", "unknown_slices", "equation_no", "equation_slices", "weight"
        )
    )

    state = unknowns.selectExpr(
        *(
            f"`{problem_col}` AS problem",
            "unknown_no",
            "unknown_slices",
            "diagonal",
            "residual",
        ),
        *(
            "0D AS coefficient",
            "0D AS direction",
            "0D AS image",
            "double('inf') AS last_energy",
            "1D AS last_step",
        ),
        "false AS solved",
    )
    solutions = []
    with cached(_repartition_by_slice(matrix, "unknown")) as by_unknown, cached(
        _repartition_by_slice(matrix, "equation")
    ) as by_equation:
        for _ in range(_MAX_ITERATIONS):
            state = write_scratch_table(
                _with_gradient_image(state, by_unknown, by_equation, penalty)
            )
            solutions.append(state.filter("solved").select("unknown_no", "coefficient"))
            state = state.filter("NOT solved").drop("solved")
            if state.isEmpty():
                return unknowns.join(union_all(solutions), "unknown_no").select(
                    problem_col, "unknown", "coefficient"
                )
            state = _apply_step(
                state.join(_compute_step_sizes(state, tolerance * penalty), "problem")
            )
    raise ArithmeticError("Ridge regression did not converge.")


def _assign_indices(
    terms: DataFrame, problem_col: str, axis: str, slice_terms: int, *aggregates: Column
) -> DataFrame:
    """Assign a unique ID to each unknown or equation, and compute the number of slices its terms need."""
    num_slices = F.ceil(F.count("*") / slice_terms).alias(f"{axis}_slices")
    aggregated = terms.groupBy(problem_col, axis).agg(num_slices, *aggregates)
    return write_scratch_table(
        aggregated.withColumn(f"{axis}_no", F.monotonically_increasing_id())
    )


def _repartition_by_slice(matrix: DataFrame, axis: str) -> DataFrame:
    salted = matrix.withColumn(
        "slice",
        F.pmod(F.xxhash64("unknown_no", "equation_no"), F.col(f"{axis}_slices")),
    )
    return salted.repartition(f"{axis}_no", "slice")


def _multiply(
    matrix: DataFrame, vector: DataFrame, input_axis: str, output_axis: str
) -> DataFrame:
    """Multiply the sparse matrix by a vector indexed by ``input_axis``, returning one indexed by ``output_axis``."""
    replicated = vector.selectExpr(
        f"{input_axis}_no",
        "value",
        f"explode(sequence(0L, {input_axis}_slices - 1)) AS slice",
    )
    return (
        matrix.join(replicated.hint("shuffle_hash"), [f"{input_axis}_no", "slice"])
        .groupBy(f"{output_axis}_no", f"{output_axis}_slices")
        .agg(F.expr("sum(weight * value) AS value"))
    )


def _with_gradient_image(
    state: DataFrame, by_unknown: DataFrame, by_equation: DataFrame, penalty: float
) -> DataFrame:
    state = state.withColumn("gradient", F.expr("residual / diagonal"))
    unsolved = state.filter("NOT solved").withColumnRenamed("gradient", "value")
    fitted = _multiply(by_unknown, unsolved, "unknown", "equation")
    gram_product = _multiply(by_equation, fitted, "equation", "unknown")
    joined = state.join(
        gram_product.hint("shuffle_hash"), ["unknown_no", "unknown_slices"], "left"
    )
    return joined.withColumn(
        "gradient_image", F.col("value") + penalty * F.col("gradient")
    ).drop("value")


def _compute_step_sizes(state: DataFrame, residual_tolerance: float) -> DataFrame:
    sums = state.groupBy("problem", "last_energy", "last_step").agg(
        F.expr(f"sqrt(sum(residual * residual)) <= {residual_tolerance!r}D AS solved"),
        F.expr("sum(residual * gradient) AS energy"),
        F.expr("sum(gradient_image * gradient) AS curvature"),
    )
    return sums.selectExpr(
        *("problem", "solved", "energy", "energy / last_energy AS momentum"),
        "if(solved, 0, energy / (curvature - momentum * energy / last_step)) AS step",
    )


def _apply_step(state: DataFrame) -> DataFrame:
    updated = state.withColumns(
        {
            "direction": F.expr("gradient + momentum * direction"),
            "image": F.expr("gradient_image + momentum * image"),
        }
    )
    return updated.selectExpr(
        *(
            "problem",
            "unknown_no",
            "unknown_slices",
            "diagonal",
            "residual - step * image AS residual",
        ),
        *("coefficient + step * direction AS coefficient", "direction", "image"),
        *("energy AS last_energy", "step AS last_step", "solved"),
    )
