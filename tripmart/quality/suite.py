"""Define data quality assertions on models and evaluate a whole suite in one Spark job."""

import math
import operator
import re
import tomllib
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.unions import union_all
from tripmart.quality import comparisons, groups, keys, rows, sequences
from tripmart.session import create_small_df

Models = Mapping[str, DataFrame]

# Per-row cost is quadratic in the number of grouping sets in a scan, and Spark allows at most 64.
MAX_KEY_CHECKS_PER_SCAN = 32


@dataclass(frozen=True)
class Check:
    """A check type: `evidence` builds its diagnostic rows, and `score` is a SQL aggregate over those rows.

    Two kinds of check can skip the diagnostic query and share a scan of the model: row-level checks with
    a failure predicate (`tally`), and key checks with a maximum row count per key (`limit`).
    """

    evidence: Callable[..., DataFrame]
    score: str = "count(*)"
    tally: Callable[..., Column] | None = None
    limit: Callable[..., keys.KeyCountLimit] | None = None


CHECKS = {
    "not_null": Check(rows.not_null, tally=rows.not_null_fails),
    "accepted_range": Check(rows.accepted_range, tally=rows.accepted_range_fails),
    "expression_is_true": Check(
        rows.expression_is_true, tally=rows.expression_is_true_fails
    ),
    "not_empty_string": Check(rows.not_empty_string, tally=rows.not_empty_string_fails),
    "unique": Check(keys.unique, limit=keys.unique_limit),
    "unique_combination": Check(
        keys.unique_combination, limit=keys.unique_combination_limit
    ),
    "accepted_values": Check(keys.accepted_values, limit=keys.accepted_values_limit),
    "not_accepted_values": Check(
        keys.not_accepted_values, limit=keys.not_accepted_values_limit
    ),
    "relationships": Check(keys.orphan_keys, "sum(n_records)"),
    "at_least_one": Check(groups.at_least_one),
    "not_constant": Check(groups.not_constant),
    "not_null_proportion": Check(groups.not_null_proportion),
    "recency": Check(groups.recency),
    "equal_rowcount": Check(
        comparisons.equal_rowcount, comparisons.EQUAL_ROWCOUNT_SCORE
    ),
    "fewer_rows_than": Check(comparisons.fewer_rows_than, comparisons.FEWER_ROWS_SCORE),
    "equality": Check(comparisons.equality, comparisons.EQUALITY_SCORE),
    "cardinality_equality": Check(comparisons.cardinality_equality),
    "sequential_values": Check(sequences.sequential_values),
    "mutually_exclusive_ranges": Check(sequences.mutually_exclusive_ranges),
}

_THRESHOLD_PATTERN = re.compile(
    r"\s*(?P<sign>[<>!]?=|<>|[<>])\s*(?P<limit>-?\d+(\.\d+)?)\s*"
)
_EVALUATION_ERRORS = (
    PySparkException,
    Py4JJavaError,
    LookupError,
    TypeError,
    ValueError,
)
_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Assertion:
    """One of the `CHECKS` applied to a model.

    `column` and `arguments` are passed to the check function; the `other` argument names a second model.
    `where` filters the model first, and `score` overrides the check's default aggregate. `warn_if` and
    `error_if` are thresholds on the score, such as '> 10'. With severity 'warn', `error_if` is ignored.
    """

    model: str
    check: str
    column: str | None = None
    arguments: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None
    where: str | None = None
    score: str | None = None
    severity: str = "error"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def __post_init__(self) -> None:
        if self.check not in CHECKS:
            raise ValueError(
                f"check must be one of {sorted(CHECKS)}, not {self.check!r}"
            )
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"severity must be 'error' or 'warn', not {self.severity!r}"
            )
        for condition in (self.warn_if, self.error_if):
            if not _THRESHOLD_PATTERN.fullmatch(condition):
                raise ValueError(f"a threshold looks like '> 10', not {condition!r}")

    def evidence(self, models: Models) -> DataFrame:
        """Return the diagnostic rows that the score is based on."""
        return CHECKS[self.check].evidence(
            _filter_model(models, self.model, self.where), **self.bound(models)
        )

    def bound(self, models: Models) -> dict[str, Any]:
        """Build the keyword arguments for the check function."""
        arguments = dict(self.arguments)
        if self.column is not None:
            arguments["column"] = self.column
        if "other" in arguments:
            arguments["other"] = models[arguments["other"]]
        return arguments

    def grade(self, score: float) -> str:
        if self.severity == "error" and _meets_threshold(self.error_if, score):
            return "error"
        return "warn" if _meets_threshold(self.warn_if, score) else "pass"


@dataclass(frozen=True)
class AssertionResult:
    """An assertion's score and status. If evaluation failed, the status is 'error' and `problem` holds the message.

    The status is based on the unrounded score; `failures` is the score rounded away from zero.
    """

    assertion: Assertion
    failures: int | None
    status: str
    problem: str | None = None


@dataclass(frozen=True)
class SuiteReport:
    outcomes: Sequence[AssertionResult]
    row_counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def has_errors(self) -> bool:
        return any(result.status == "error" for result in self.outcomes)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "model string, column_name string, check_name string, failures bigint, status string"
        records = [
            (
                spec.model,
                spec.column,
                spec.name or spec.check,
                result.failures,
                result.status,
                result.problem,
            )
            for result in self.outcomes
            for spec in [result.assertion]
        ]
        return create_small_df(spark, records, f"{schema}, problem string")


def parse_assertions(toml: str) -> list[Assertion]:
    """Parse TOML `[[assertion]]` tables whose keys are the fields of `Assertion`."""
    return [Assertion(**fields) for fields in tomllib.loads(toml)["assertion"]]


def run_suite(
    models: Models, assertions: Sequence[Assertion], count_rows: Sequence[str] = ()
) -> SuiteReport:
    """Evaluate all assertions and compute row counts for the models in `count_rows` in the same query.

    Only one score per assertion is collected to the driver. An assertion that cannot be evaluated is
    reported as an error without blocking the others. Planning errors, such as a misspelt column, are
    caught before any scan. After a runtime error, each model is retried separately, followed by each
    assertion of the failing model. Unreadable models are omitted from the row counts.
    """
    tasks = dict(enumerate([*assertions, *count_rows]))
    results = _evaluate_tasks(models, tasks)

    row_counts = {
        tasks[idx]: results[idx] for idx in range(len(assertions), len(tasks))
    }
    return SuiteReport(
        [
            _build_result(assertion, results[idx])
            for idx, assertion in enumerate(assertions)
        ],
        {
            model: int(count)
            for model, count in row_counts.items()
            if not isinstance(count, Exception)
        },
    )


def _build_result(assertion: Assertion, score: float | Exception) -> AssertionResult:
    if isinstance(score, Exception):
        cause = (
            score.java_exception.getMessage()
            if isinstance(score, Py4JJavaError)
            else score
        )
        return AssertionResult(assertion, None, "error", str(cause).splitlines()[0])
    if not math.isfinite(score):
        return AssertionResult(assertion, None, "error", f"the score is {score}")
    return AssertionResult(
        assertion,
        int(math.copysign(math.ceil(abs(score)), score)),
        assertion.grade(score),
    )


def _evaluate_tasks(
    models: Models, tasks: Mapping[int, Assertion | str]
) -> dict[int, float | Exception]:
    if not tasks:
        return {}
    try:
        scores_df = _build_scores_query(models, tasks)
    except _EVALUATION_ERRORS:
        if not (errors := _find_planning_errors(models, tasks)):
            raise
        return errors | _evaluate_tasks(
            models, {idx: task for idx, task in tasks.items() if idx not in errors}
        )
    try:
        return {idx: score or 0 for idx, score in scores_df.collect()}
    except _EVALUATION_ERRORS as error:
        if len(tasks) == 1:
            return dict.fromkeys(tasks, error)
    tasks_by_model = defaultdict(dict)
    for idx, task in tasks.items():
        tasks_by_model[getattr(task, "model", task)][idx] = task
    batches = (
        tasks_by_model.values()
        if len(tasks_by_model) > 1
        else [{idx: task} for idx, task in tasks.items()]
    )
    return {
        idx: result
        for batch in batches
        for idx, result in _evaluate_tasks(models, batch).items()
    }


def _find_planning_errors(
    models: Models, tasks: Mapping[int, Assertion | str]
) -> dict[int, Exception]:
    """Return the exception for each task whose query cannot be planned, keyed by task index."""
    errors = {}
    for idx, task in tasks.items():
        try:
            _build_scores_query(models, {idx: task})
        except _EVALUATION_ERRORS as error:
            errors[idx] = error
    return errors


def _build_scores_query(
    models: Models, tasks: Mapping[int, Assertion | str]
) -> DataFrame:
    """Union one shared scan per model for row-level and key checks with one query per remaining assertion.

    A task given as a model name computes its row count. Key checks over the per-scan limit use additional scans.
    """
    scan_tasks: dict[tuple[str, int], dict[int, Assertion | str]] = defaultdict(dict)
    queries, key_check_counts = [], Counter()
    for idx, task in tasks.items():
        if isinstance(task, str):
            scan_tasks[task, 0][idx] = task
        elif (
            (check := CHECKS[task.check]).tally or check.limit
        ) and task.score is None:
            scan_idx = (
                key_check_counts[task.model] // MAX_KEY_CHECKS_PER_SCAN
                if check.limit
                else 0
            )
            scan_tasks[task.model, scan_idx][idx] = task
            key_check_counts[task.model] += bool(check.limit)
        else:
            queries.append(
                _aggregate_to_rows(
                    task.evidence(models), {idx: F.expr(task.score or check.score)}
                )
            )
    return union_all(
        queries
        + [
            _build_shared_scan(models, model, batch)
            for (model, _), batch in scan_tasks.items()
        ]
    )


def _build_shared_scan(
    models: Models, model: str, tasks: Mapping[int, Assertion | str]
) -> DataFrame:
    """Score tasks in one scan, using one column per task and one grouping set per key check.

    A task's column is null for rows excluded by its filter. Every grouping set covers all rows,
    so row-level counts are summed over the first set only.
    """
    task_columns, limits, filters = {}, {}, []
    for idx, task in tasks.items():
        expr, where = F.lit(True), getattr(task, "where", None)
        if isinstance(task, Assertion):
            check = CHECKS[task.check]
            if check.limit:
                expr, limits[idx] = check.limit(**task.bound(models))
            else:
                expr = check.tally(**task.bound(models))
        task_columns[f"cell_{idx}"] = F.when(F.expr(where), expr) if where else expr
        filters.append(where)
    source = (
        models[model].filter(reduce(operator.or_, map(F.expr, filters)))
        if all(filters)
        else models[model]
    )
    source = source.select(*(expr.alias(name) for name, expr in task_columns.items()))
    count_exprs = {idx: F.count_if(f"cell_{idx}") for idx in tasks if idx not in limits}
    if not limits:
        return _aggregate_to_rows(source, count_exprs)

    key_columns = [f"cell_{idx}" for idx in limits]
    key_counts = source.groupingSets([[key] for key in key_columns], *key_columns).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"grouping({key_columns[0]}) = 0 AS is_first_set"),
        *(count_expr.alias(f"cell_{idx}") for idx, count_expr in count_exprs.items()),
    )
    scores = {
        idx: f"count(cell_{idx}) FILTER (WHERE n_rows > {max_rows})"
        for idx, max_rows in limits.items()
    }
    scores |= {
        idx: f"sum(cell_{idx}) FILTER (WHERE is_first_set)" for idx in count_exprs
    }
    return _aggregate_to_rows(
        key_counts, {idx: F.expr(score) for idx, score in scores.items()}
    )


def _aggregate_to_rows(
    source: DataFrame, aggregates: Mapping[int, Column]
) -> DataFrame:
    """Compute all aggregates in one pass and return one (task index, value) row for each."""
    pairs = (
        F.struct(F.lit(idx).alias("slot"), aggregate.cast("double").alias("number"))
        for idx, aggregate in aggregates.items()
    )
    return source.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _filter_model(models: Models, model: str, where: str | None) -> DataFrame:
    return models[model].filter(where) if where else models[model]


def _meets_threshold(condition: str, score: float) -> bool:
    match = _THRESHOLD_PATTERN.fullmatch(condition)
    return _COMPARISON_OPERATORS[match["sign"]](score, float(match["limit"]))
