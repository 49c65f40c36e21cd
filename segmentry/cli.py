"""Command-line interface: ``python -m segmentry <job> --source ... --target ...``.

Each job's options and help text are generated from its function signature and docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.columns import SchemaError
from segmentry.plans import inventory, panels
from segmentry.plans.errors import comparisons, correlations, distributions, study
from segmentry.plans.flowers import clusters as flower_clusters
from segmentry.plans.flowers import measurements
from segmentry.plans.parcels import acquisition, deliveries, preparation, transactions
from segmentry.plans.parcels import datasets as parcel_datasets
from segmentry.plans.roll import cleaning, neighbourhoods, single_unit
from segmentry.plans.roll import profiling as roll_profiling
from segmentry.plans.shoppers import datasets as shopper_datasets
from segmentry.plans.shoppers import loading, saved_segments, segments
from segmentry.plans.shoppers import profiling as shopper_profiling
from segmentry.plans.shoppers import study as shopper_study
from segmentry.session import build_session
from segmentry.sources import database
from segmentry.sources.schemas import ROLL, SHOPPERS, TRANSACTIONS
from segmentry.sources.store import Target
from segmentry.streaming import listings as listing_streams
from segmentry.streaming import shoppers as shopper_streams
from segmentry.streaming import transactions as transaction_streams
from segmentry.streaming.runner import FILES_PER_BATCH, read_input_stream

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    inventory.table_shapes,
    database.read_extract,
    roll_profiling.preview_properties,
    roll_profiling.missing_by_column,
    roll_profiling.missing_by_row,
    roll_profiling.lookup_coverage,
    roll_profiling.room_combination_counts,
    roll_profiling.property_quantiles,
    roll_profiling.sort_properties_by_value,
    roll_profiling.approx_property_summary,
    roll_profiling.approx_frequent_values,
    cleaning.sparse_column_decisions,
    cleaning.prune_raw_properties,
    cleaning.impute_properties,
    cleaning.property_iqr_fences,
    cleaning.approx_outlier_fences,
    cleaning.stable_parcel_split,
    single_unit.single_unit_audit,
    single_unit.land_use_counts,
    single_unit.single_unit_feature_table,
    neighbourhoods.county_location_clusters,
    acquisition.acquire_properties,
    acquisition.property_snapshot,
    acquisition.summarize_properties,
    acquisition.acquired_counts_and_gaps,
    transactions.latest_transaction_per_parcel,
    transactions.attach_transactions_to_parcels,
    transactions.split_transactions,
    deliveries.merge_new_transactions,
    preparation.clean_single_unit_homes,
    preparation.prepare_properties,
    preparation.prepared_null_counts,
    preparation.county_counts_before_after,
    preparation.preparation_funnel,
    parcel_datasets.property_exploration_data,
    parcel_datasets.property_modeling_data,
    study.explore_properties,
    comparisons.error_by_county_and_size,
    comparisons.error_by_county_and_lot_size,
    comparisons.zip_mean_error,
    comparisons.error_anova,
    comparisons.county_pair_tests,
    comparisons.size_band_error_tests,
    comparisons.zip_error_ttests,
    comparisons.zip_error_outliers,
    comparisons.property_cluster_error_tests,
    correlations.area_error_correlation,
    correlations.county_error_correlations,
    correlations.age_error_partial_correlation,
    distributions.property_histograms,
    distributions.log_error_histogram,
    distributions.log_error_density,
    distributions.approx_error_density,
    distributions.county_error_boxes,
    distributions.zip_error_boxes,
    distributions.error_scatter_grid,
    distributions.approx_zip_error_quartiles,
    loading.shopper_snapshot,
    loading.ingest_shopper_csv,
    shopper_profiling.summarize_shoppers,
    shopper_profiling.melt_shoppers,
    shopper_profiling.shopper_faceted_histogram,
    shopper_profiling.scaler_effect_histograms,
    shopper_profiling.income_outlier_rows,
    shopper_profiling.shopper_outlier_columns,
    shopper_profiling.shopper_outlier_summary,
    shopper_datasets.shopper_exploration_data,
    shopper_datasets.shopper_modeling_data,
    shopper_datasets.impute_shoppers_from_train,
    shopper_datasets.stratified_split_shoppers,
    shopper_datasets.one_hot_shoppers,
    shopper_datasets.standard_scale_shoppers,
    segments.segment_shoppers,
    segments.segment_shoppers_scaled,
    segments.segment_scaling_effect,
    segments.standardized_segment_profiles,
    segments.shopper_segment_grid,
    segments.scaled_segment_grid,
    segments.shopper_elbow,
    segments.shopper_k_sweep,
    segments.choose_cluster_count,
    saved_segments.assign_to_saved_centres,
    saved_segments.refine_saved_centres,
    saved_segments.segment_silhouettes,
    shopper_study.train_and_score_segments,
    measurements.import_flowers_csv,
    measurements.flower_column_info,
    measurements.describe_flowers,
    flower_clusters.cluster_flowers,
    flower_clusters.flower_elbow,
    flower_clusters.flower_k_sweep,
    flower_clusters.flower_cluster_overlay,
    flower_clusters.flower_cluster_species_crosstab,
    flower_clusters.flower_cluster_grid,
    panels.k_sweep_panels,
    transaction_streams.stream_latest_transactions,
    transaction_streams.stream_enrich_transactions,
    transaction_streams.stream_zip_mean_error,
    transaction_streams.stream_error_outliers,
    listing_streams.stream_missing_by_column,
    shopper_streams.stream_segment_assignment,
    shopper_streams.stream_update_centres,
)

# Maps the name of a streaming job's first parameter to the table its input stream contains.
_STREAMING_TABLES = {
    "transactions": TRANSACTIONS,
    "listings": ROLL,
    "shoppers": SHOPPERS,
}

_OPTION_HELP = {
    "source": "folder of source tables, catalog:<namespace>, database:<name> or acquired:<folder>",
    "name": "name under which the session's settings describe the extract",
    "export": "CSV file or folder to load",
    "delivery": "Parquet file or folder of new transactions",
    "remove": "columns to remove first",
    "column_proportion": "share of rows in which a column must have a value",
    "row_proportion": "share of the kept columns in which a row must have a value",
    "refresh": "read the source again even if a stored copy exists",
    "features": "columns to use as features",
    "scale": "add min-max scaled columns",
    "stratify_by": "column whose values are the strata",
    "k": "number of clusters",
    "multiplier": "interquartile ranges from the third quartile to the fence",
    "model": "location of a saved segmentation; the standing segments if left out",
    "retention": "share of their weight that earlier rows keep after each batch",
    "every": "keep running at this interval, such as '1 minute'",
}


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "segmentry", description="Prepare, explore and segment large tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        first_param, *params = inspect.signature(job).parameters.values()
        if first_param.name in _STREAMING_TABLES:
            subparser.add_argument(
                "--inbox", required=True, help="folder where Parquet files arrive"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=FILES_PER_BATCH
            )
        for param in params:
            if param.name != "target":
                _add_option(subparser, param)
        subparser.add_argument(
            "--target", required=_writes_outputs(job), help="folder for outputs"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    return parser


def _writes_outputs(job: Job) -> bool:
    return "target" in inspect.signature(job).parameters


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    default = param.default
    help_text = _OPTION_HELP[param.name]
    if default is param.empty or default is None:
        parser.add_argument(flag, required=default is param.empty, help=help_text)
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": type(default)}
    parser.add_argument(
        flag, default=default, help=f"{help_text} (default: %(default)s)", **kwargs
    )


def run_job(spark: SparkSession, job: Job, target: str | None, **options) -> DataFrame:
    """Run a job and return its result.

    If ``target`` is set and the job writes no outputs itself, save the result under the job's name.
    """
    first_param = next(iter(inspect.signature(job).parameters))
    if first_param in _STREAMING_TABLES:
        input_dir = options.pop("inbox")
        files_per_batch = options.pop("files_per_batch")
        stream_df = read_input_stream(
            spark, input_dir, _STREAMING_TABLES[first_param], files_per_batch
        )
        return job(stream_df, target=target, **options)
    if _writes_outputs(job):
        return job(spark, target=target, **options)
    result_df = job(spark, **options)
    return Target(spark, target).write(job.__name__, result_df) if target else result_df


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    n_preview_rows = options.pop("show")
    try:
        result_df = run_job(build_session(), **options)
    except SchemaError as error:
        raise SystemExit(f"segmentry: {error}") from error
    if n_preview_rows > 0:
        result_df.show(n_preview_rows, truncate=40)
