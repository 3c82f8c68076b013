"""Rule parameters: the value in force per (rule, name), as typed values or as text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import MONEY, PARAMETER_NAMES, RuleParams
from payoutwatch.sources.tables import read_table

# Spark type of each typed parameter field.
PARAMETER_TYPES = {
    "preceding_days": "int",
    "min_amount": MONEY,
    "min_count": "int",
    "count_branch_amount": MONEY,
    "amount_only_threshold": MONEY,
    "load_days": "int",
}


def parameters_in_force(ruleparams: DataFrame) -> DataFrame:
    """(rule_id, param_name, param_value): the newest version's value, trimmed.

    Versions equal in (rule_id, param_name, lastmoddate) are copies, so ``max_by`` picks
    exactly one value.
    """
    return (
        ruleparams.groupBy("rule_id", "param_name")
        .agg(F.max_by("param_value", "lastmoddate").alias("param_value"))
        .select("rule_id", "param_name", F.trim("param_value").alias("param_value"))
    )


def rule_parameter_table(ruleparams: DataFrame, rule_id: str) -> DataFrame:
    """One row with the rule's six parameters cast to their types; missing gives NULL."""
    in_force = parameters_in_force(ruleparams.where(F.col("rule_id") == rule_id))
    return in_force.groupBy().pivot("param_name", list(PARAMETER_NAMES)).agg(F.first("param_value")).select(*_typed())


def _typed() -> list[Column]:
    return [
        F.col(f"`{name}`").try_cast(PARAMETER_TYPES[field]).alias(field) for name, field in PARAMETER_NAMES.items()
    ]


def every_rule(ruleparams: DataFrame) -> list[RuleParams]:
    """All rules of the parameter table, a field None where its value is missing or no number.

    Brought to the driver: one short row for each configured rule.
    """
    in_force = parameters_in_force(ruleparams.where(F.col("rule_id").isNotNull()))
    pivoted = in_force.groupBy("rule_id").pivot("param_name", list(PARAMETER_NAMES)).agg(F.first("param_value"))
    return [RuleParams(**row.asDict()) for row in pivoted.select("rule_id", *_typed()).orderBy("rule_id").collect()]


def rule_parameter_lookup(spark: SparkSession, tables_dir: str, rule_id: str = "20") -> DataFrame:
    return rule_parameter_table(read_table(spark, tables_dir, "ruleparams"), rule_id)


def load_rule_params(ruleparams: DataFrame, rule_id: str) -> RuleParams:
    """Bring one rule's six typed values to the driver (a single row)."""
    row = rule_parameter_table(ruleparams, rule_id).first()
    values = row.asDict() if row is not None else {}
    missing = [field for field in PARAMETER_NAMES.values() if values.get(field) is None]
    if missing:
        raise ValueError(f"rule {rule_id} lacks parameters: {', '.join(missing)}")
    return RuleParams(
        rule_id=rule_id,
        preceding_days=int(values["preceding_days"]),
        min_amount=Decimal(values["min_amount"]),
        min_count=int(values["min_count"]),
        count_branch_amount=Decimal(values["count_branch_amount"]),
        amount_only_threshold=Decimal(values["amount_only_threshold"]),
        load_days=int(values["load_days"]),
    )


def rule_dimension(ruleparams: DataFrame) -> DataFrame:
    """One row per rule: the six known parameters in force as text, and how many names it has."""
    in_force = parameters_in_force(ruleparams)
    known = in_force.groupBy("rule_id").pivot("param_name", list(PARAMETER_NAMES)).agg(F.first("param_value"))
    counts = ruleparams.groupBy("rule_id").agg(F.countDistinct("param_name").alias("param_count"))
    return known.join(counts, "rule_id").select(
        "rule_id", *[F.col(f"`{name}`") for name in PARAMETER_NAMES], "param_count"
    )


def rule_dimension_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_dimension(read_table(spark, tables_dir, "ruleparams"))
