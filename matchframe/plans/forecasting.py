"""Revenue-forecast jobs over the table of initiative form inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import forecast as fc
from matchframe.plans.base import tables


def _inputs(spark, data_dir):
    return tables(spark, data_dir).initiative_inputs


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best, expected and worst value of every initiative field."""
    return fc.expand_scenarios(_inputs(spark, data_dir))


EXPAND_SCENARIOS_SQL = """
WITH x AS (SELECT * EXCLUDE (model, rn), lower(trim(model)) AS model FROM (
    SELECT *, row_number() OVER (PARTITION BY initiative_id, field) AS rn FROM initiative_inputs)
  WHERE rn = 1),
y AS (SELECT *, field IN ('cost', 'tool_cost', 'costs', 'initiative_cost', 'competition',
                          'current_churn') AS rev FROM x)
SELECT initiative_id, model, field, 'best' AS scenario,
  CASE WHEN max_value IS NULL THEN min_value WHEN rev THEN min_value ELSE max_value END AS value FROM y
UNION ALL
SELECT initiative_id, model, field, 'expected',
  CASE WHEN max_value IS NULL THEN min_value ELSE (min_value + max_value) / 2 END FROM y
UNION ALL
SELECT initiative_id, model, field, 'worst',
  CASE WHEN max_value IS NULL THEN min_value WHEN rev THEN max_value ELSE min_value END FROM y"""


def validate_initiatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule broken by each initiative's inputs."""
    return fc.validate_initiatives(_inputs(spark, data_dir))


def upsell_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsell revenue per initiative in three scenarios with metrics."""
    return fc.model_forecast(_inputs(spark, data_dir), "upsell")


def internal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings of internal productivity tools in three scenarios."""
    return fc.model_forecast(_inputs(spark, data_dir), "internal")


def market_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-market revenue per initiative in three scenarios."""
    return fc.model_forecast(_inputs(spark, data_dir), "market")


def satisfaction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue effect of raising customer satisfaction in three scenarios."""
    return fc.model_forecast(_inputs(spark, data_dir), "satisfaction")


UPSELL_FORECAST_SQL = f"""
WITH s AS ({EXPAND_SCENARIOS_SQL}),
w AS (SELECT initiative_id,
  max(value) FILTER (WHERE scenario = 'best' AND field = 'customers') AS bc,
  max(value) FILTER (WHERE scenario = 'best' AND field = 'rate') AS br,
  max(value) FILTER (WHERE scenario = 'best' AND field = 'price') AS bp,
  max(value) FILTER (WHERE scenario = 'best' AND field = 'cost') AS bk,
  max(value) FILTER (WHERE scenario = 'expected' AND field = 'customers') AS ec,
  max(value) FILTER (WHERE scenario = 'expected' AND field = 'rate') AS er,
  max(value) FILTER (WHERE scenario = 'expected' AND field = 'price') AS ep,
  max(value) FILTER (WHERE scenario = 'expected' AND field = 'cost') AS ek,
  max(value) FILTER (WHERE scenario = 'worst' AND field = 'customers') AS wc,
  max(value) FILTER (WHERE scenario = 'worst' AND field = 'rate') AS wr,
  max(value) FILTER (WHERE scenario = 'worst' AND field = 'price') AS wp,
  max(value) FILTER (WHERE scenario = 'worst' AND field = 'cost') AS wk
  FROM s WHERE model = 'upsell' GROUP BY initiative_id),
c AS (SELECT initiative_id, max(confidence) AS conf FROM (
    SELECT *, row_number() OVER (PARTITION BY initiative_id, field) AS rn FROM initiative_inputs)
  WHERE rn = 1 GROUP BY initiative_id),
v AS (SELECT w.*, coalesce(c.conf, 5) AS confidence,
  coalesce(bc, 0) * coalesce(br, 0) / 100 * coalesce(bp, 0) - coalesce(bk, 0) AS best,
  coalesce(wc, 0) * coalesce(wr, 0) / 100 * coalesce(wp, 0) - coalesce(wk, 0) AS worst,
  ec IS NULL OR er IS NULL OR ep IS NULL OR ek IS NULL AS err
  FROM w LEFT JOIN c USING (initiative_id))
SELECT initiative_id, best AS best_case,
  CASE WHEN NOT err THEN ec * er / 100 * ep - ek END AS expected_case, worst AS worst_case,
  abs(best - worst) / 2 AS error_margin, confidence, err AS error,
  CASE WHEN NOT err THEN ec * er / 100 END AS potential_upgrades,
  CASE WHEN NOT err THEN ec * er / 100 * ep END AS gross_revenue,
  CASE WHEN NOT err THEN ek END AS implementation_cost,
  CASE WHEN NOT err THEN er END AS upgrade_rate,
  CASE WHEN NOT err THEN ep END AS revenue_per_customer
FROM v"""


def _model_sql(model: str) -> str:
    """DuckDB statement for one model's forecast: missing fields count 0 in
    best and worst and make the expected case and metrics NULL."""
    fields = fc.MODEL_FIELDS[model]

    def formulas(v):
        if model == "internal":
            gain = f"(1 - 1.0 / (1 + {v('velocity_increase')} / 100))"
            cost = f"({v('annual_hours')} * {v('avg_salary')})"
            return {"value": f"{cost} * {gain} - {v('tool_cost')}",
                    "current_annual_cost": cost, "tool_cost": v("tool_cost"),
                    "efficiency_gain_percent": f"100 * {gain}", "annual_savings": f"{cost} * {gain}",
                    "velocity_improvement": v("velocity_increase"),
                    "hours_saved": f"{v('annual_hours')} * {gain}"}
        if model == "market":
            avail = f"({v('customers')} * (1 - {v('competition')} / 100))"
            pot = f"({avail} * {v('rate')} / 100)"
            return {"value": f"{pot} * {v('value')} - {v('costs')}", "available_market": avail,
                    "potential_customers": pot, "gross_revenue": f"{pot} * {v('value')}",
                    "initial_costs": v("costs"),
                    "effective_penetration": f"{v('rate')} * (1 - {v('competition')} / 100)",
                    "market_share_remaining": f"100 - {v('competition')}"}
        d = f"({v('target_nps')} - {v('current_nps')})"
        direct = f"({d} * {v('revenue_impact')})"
        cut = f"(({d} / 10) * 0.2)"
        ret = f"(({v('current_churn')} / 100) * {cut} * {direct})"
        return {"value": f"{direct} + {ret} - {v('initiative_cost')}", "nps_improvement": d,
                "direct_revenue_impact": direct, "churn_improvement_percentage": f"100 * {cut}",
                "retention_revenue": ret, "total_revenue_impact": f"{direct} + {ret}",
                "initiative_cost": v("initiative_cost")}

    pivots = ", ".join(f"max(value) FILTER (WHERE scenario = '{sc}' AND field = '{f}') AS {sc[0]}_{f}"
                       for sc in ("best", "expected", "worst") for f in fields)
    best = formulas(lambda f: f"coalesce(b_{f}, 0)")
    worst = formulas(lambda f: f"coalesce(w_{f}, 0)")
    exp = formulas(lambda f: f"e_{f}")
    err = " OR ".join(f"e_{f} IS NULL" for f in fields)
    metrics = ", ".join(f"CASE WHEN NOT err THEN {e} END AS {m}" for m, e in exp.items()
                        if m != "value")
    return f"""
WITH s AS ({EXPAND_SCENARIOS_SQL}),
w AS (SELECT initiative_id, {pivots} FROM s WHERE model = '{model}' GROUP BY initiative_id),
c AS (SELECT initiative_id, max(confidence) AS conf FROM (
    SELECT *, row_number() OVER (PARTITION BY initiative_id, field) AS rn FROM initiative_inputs)
  WHERE rn = 1 GROUP BY initiative_id),
v AS (SELECT w.*, coalesce(c.conf, 5) AS confidence, {best['value']} AS best,
             {worst['value']} AS worst, ({err}) AS err
      FROM w LEFT JOIN c USING (initiative_id))
SELECT initiative_id, best AS best_case, CASE WHEN NOT err THEN {exp['value']} END AS expected_case,
  worst AS worst_case, abs(best - worst) / 2 AS error_margin, confidence, err AS error, {metrics}
FROM v"""


INTERNAL_FORECAST_SQL = _model_sql("internal")
MARKET_FORECAST_SQL = _model_sql("market")
SATISFACTION_FORECAST_SQL = _model_sql("satisfaction")


def _in(values):
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_OTHER = sorted(set(fc.ALL_FIELDS) - set(fc.PERCENT_FIELDS) - set(fc.NPS_FIELDS))

VALIDATE_INITIATIVES_SQL = f"""
WITH x AS (SELECT * EXCLUDE (model, rn), lower(trim(model)) AS model FROM (
    SELECT *, row_number() OVER (PARTITION BY initiative_id, field) AS rn FROM initiative_inputs)
  WHERE rn = 1),
m AS (SELECT initiative_id, any_value(model) AS model FROM x GROUP BY 1),
req AS (SELECT * FROM (VALUES {", ".join(f"('{m}', '{f}')" for m, fs in fc.MODEL_FIELDS.items()
                                          for f in fs)}) t(model, field)),
ex AS (SELECT initiative_id, field,
              CASE WHEN max_value IS NULL THEN min_value ELSE (min_value + max_value) / 2 END AS e
       FROM x)
SELECT initiative_id, field, 'not_a_number' AS rule FROM x WHERE min_value IS NULL
UNION ALL SELECT initiative_id, field, 'min_above_max' FROM x WHERE min_value > max_value
UNION ALL SELECT initiative_id, field, 'percent_range' FROM x
  WHERE field IN {_in(fc.PERCENT_FIELDS)} AND (min_value < 0 OR min_value > 100
        OR max_value < 0 OR max_value > 100)
UNION ALL SELECT initiative_id, field, 'nps_range' FROM x
  WHERE field IN {_in(fc.NPS_FIELDS)} AND (min_value < -100 OR min_value > 100
        OR max_value < -100 OR max_value > 100)
UNION ALL SELECT initiative_id, field, 'negative_amount' FROM x
  WHERE field NOT IN {_in(fc.PERCENT_FIELDS + fc.NPS_FIELDS)} AND (min_value < 0 OR max_value < 0)
UNION ALL SELECT initiative_id, NULL, 'unknown_model' FROM m
  WHERE model NOT IN {_in(fc.MODEL_FIELDS)}
UNION ALL SELECT DISTINCT initiative_id, NULL, 'confidence_range' FROM x
  WHERE confidence < 0 OR confidence > 10
UNION ALL SELECT m.initiative_id, req.field, 'missing_field' FROM m JOIN req USING (model)
  WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.initiative_id = m.initiative_id AND x.field = req.field)
UNION ALL SELECT m.initiative_id, NULL, 'target_not_above_current' FROM m
  JOIN ex t ON t.initiative_id = m.initiative_id AND t.field = 'target_nps'
  JOIN ex c ON c.initiative_id = m.initiative_id AND c.field = 'current_nps'
  WHERE m.model = 'satisfaction' AND t.e <= c.e"""

FORECAST_INITIATIVES_SQL = f"""
WITH bad AS (SELECT DISTINCT initiative_id FROM ({VALIDATE_INITIATIVES_SQL})),
x AS (SELECT * EXCLUDE (model, rn), lower(trim(model)) AS model FROM (
    SELECT *, row_number() OVER (PARTITION BY initiative_id, field) AS rn FROM initiative_inputs)
  WHERE rn = 1),
base AS (SELECT initiative_id, any_value(model) AS model, coalesce(max(confidence), 5) AS confidence
         FROM x GROUP BY 1),
cases AS ({" UNION ALL ".join(
    f"SELECT initiative_id, best_case, expected_case, worst_case, error_margin FROM ({sql})"
    for sql in (UPSELL_FORECAST_SQL, INTERNAL_FORECAST_SQL, MARKET_FORECAST_SQL,
                SATISFACTION_FORECAST_SQL))})
SELECT b.initiative_id, b.model, v AS valid,
  CASE WHEN v THEN best_case END AS best_case, CASE WHEN v THEN expected_case END AS expected_case,
  CASE WHEN v THEN worst_case END AS worst_case, CASE WHEN v THEN error_margin END AS error_margin,
  b.confidence
FROM (SELECT base.*, bad.initiative_id IS NULL AND base.model IN {_in(fc.MODEL_FIELDS)} AS v
      FROM base LEFT JOIN bad USING (initiative_id)) b
LEFT JOIN cases USING (initiative_id)"""


def forecast_initiatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every initiative's best, expected and worst return under its model,
    with invalid initiatives kept as flagged rows."""
    return fc.forecast_initiatives(_inputs(spark, data_dir))


def initiative_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the range of each input moves an initiative's forecast."""
    return fc.initiative_sensitivity(_inputs(spark, data_dir))


def confidence_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid initiative's expected value widened by its confidence."""
    return fc.confidence_ranges(fc.forecast_initiatives(_inputs(spark, data_dir)))


def growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast case spread over months 0-12 along its growth shape."""
    return fc.growth_curves(fc.forecast_initiatives(_inputs(spark, data_dir)))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted expected-case metrics of each valid initiative."""
    inputs = _inputs(spark, data_dir)
    scenarios = fc.scenario_table(inputs)
    per_model = {m: fc.model_forecast(inputs, m, scenarios) for m in fc.REPORT_METRICS}
    return fc.forecast_report(per_model, fc.forecast_initiatives(inputs))


def write_forecasts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write forecasts, violations, growth curves and the metric report as
    Parquet folders under ``out_dir`` (each overwritten as a whole)."""
    inputs = _inputs(spark, data_dir)
    fc.forecast_initiatives(inputs).write.mode("overwrite").parquet(
        f"{out_dir}/forecasts")
    fc.validate_initiatives(inputs).write.mode("overwrite").parquet(
        f"{out_dir}/violations")
    growth_curves(spark, data_dir).write.mode("overwrite").parquet(
        f"{out_dir}/growth_curves")
    forecast_report(spark, data_dir).write.mode("overwrite").parquet(
        f"{out_dir}/report")


CONFIDENCE_RANGES_SQL = f"""
SELECT initiative_id, expected_case AS base, confidence,
  expected_case * (1 + 0.02 * confidence + 0.05 * (10 - confidence)) AS best,
  expected_case * (1 - 0.03 * (10 - confidence) - 0.05 * (10 - confidence)) AS worst,
  expected_case * 0.05 * (10 - confidence) AS margin, 10 * confidence AS "interval"
FROM ({FORECAST_INITIATIVES_SQL}) WHERE valid"""


GROWTH_CURVES_SQL = f"""
SELECT initiative_id, scenario, CAST(3 * i AS INT) AS month,
  c * CASE WHEN model = 'market' THEN 1 / (1 + exp(-1.5 * (i - 2))) ELSE i / 4.0 END AS value
FROM (SELECT initiative_id, model, unnest(['best', 'expected', 'worst']) AS scenario,
             unnest([best_case, expected_case, worst_case]) AS c FROM ({FORECAST_INITIATIVES_SQL}) WHERE valid),
     range(5) t(i)"""
