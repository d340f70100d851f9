"""Dashboard KPI: the number of districts that the risk model predicts to be critical."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.domain import CRITICAL
from freshet.functions.columns import all_not_null, alias_columns
from freshet.models.classifiers import RiskForest
from freshet.models.examples import with_risk_features
from freshet.reports.filters import GlobalFilter
from freshet.sources.workspace import materialize
from freshet.warehouse.dimensions import select_district_locations

log = logging.getLogger(__name__)


def predictions_by_district(
    model: RiskForest,
    features: DataFrame,
    locations: DataFrame,
    filters: Mapping[str, GlobalFilter],
) -> DataFrame:
    """Compare rainfall-rule and model risk levels of complete facts per named filter and district.

    ``critical_districts`` is each filter's KPI: the number of districts with at least one fact
    predicted critical. It is also logged, as 0 for a filter that matches no rows. Each record is
    scored once; the filters apply to yearly subtotals.
    """
    rule_level = F.col("status_risiko")
    prediction = F.col("prediksi_risiko")
    counts = {
        "records": F.count("*"),
        "rule_critical": F.count_if(rule_level == CRITICAL),
        "predicted_critical": F.count_if(prediction == CRITICAL),
        "agreeing": F.count_if(prediction == rule_level),
    }
    matched_filters = F.array(
        *[
            F.when(global_filter.passes(), name)
            for name, global_filter in filters.items()
        ]
    )
    districts = materialize(
        model.score(
            with_risk_features(features).where(all_not_null(["tanggal", "kabupaten"]))
        )
        .groupBy("kabupaten", "tahun")
        .agg(*alias_columns(counts))
        .join(
            select_district_locations(locations).select("kabupaten", "provinsi"),
            "kabupaten",
        )
        .withColumn("filter_name", F.explode(F.array_compact(matched_filters)))
        .groupBy("filter_name", "kabupaten", "provinsi")
        .agg(*alias_columns({name: F.sum(name) for name in counts}))
    )
    critical_counts = (
        districts.where("predicted_critical > 0")
        .groupBy("filter_name")
        .count()
        .collect()
    )
    kpis = dict.fromkeys(filters, 0) | dict(critical_counts)
    log.info("districts predicted critical: %s", kpis)
    kpi_map = F.map_from_arrays(F.lit(list(kpis)), F.lit(list(kpis.values())))
    return districts.withColumn(
        "critical_districts", kpi_map[F.col("filter_name")].cast("long")
    )
