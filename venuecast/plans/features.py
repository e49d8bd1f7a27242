"""Queries that derive, fit, store and apply features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from venuecast.core.lookup import Lookup, join_lookups
from venuecast.core.staging import measure_size
from venuecast.jobs import ingestion, preparation
from venuecast.operators import features, habits, vocabulary
from venuecast.operators.catalogue import infer_home_cities
from venuecast.operators.features import (
    FEATURE_TABLE,
    MODEL_INPUTS,
    FeatureSet,
    FittedFeatures,
)
from venuecast.plans.inputs import split_visits_at_cutoff
from venuecast.session import make_scratch_path
from venuecast.sources import files
from venuecast.sources.tables import load, get_table_path


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour, weekday, month, time-of-day bin and cyclical encodings for each visit."""
    return _fit_transform(
        spark, data_dir, FEATURE_TABLE.only(*features.TEMPORAL_COLUMNS)
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount transforms, age bin and scaled tenure for each visit."""
    return _fit_transform(spark, data_dir, FEATURE_TABLE.only(*features.USER_COLUMNS))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member visit frequency and overall popularity features for each visit."""
    return _fit_transform(
        spark, data_dir, FEATURE_TABLE.only(*features.INTERACTION_COLUMNS)
    )


def spending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction amount with the member's spending statistics."""
    return _fit_transform(spark, data_dir, MODEL_INPUTS.only(*habits.SPENDING_FEATURES))


def member_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's 36 input features for each visit."""
    return _fit_transform(spark, data_dir, MODEL_INPUTS)


def item_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishment's average ticket size and count of non-null amounts for each visit."""
    visits_with_stats = habits.with_ticket_stats(load(spark, data_dir, "visit_history"))
    return visits_with_stats.select(
        "txn_id",
        "establecimiento",
        "establishment_avg_ticket",
        "establishment_popularity",
    )


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the feature table it writes."""
    scratch_dir = make_scratch_path(spark, "features")
    return preparation.fit_features(
        spark,
        get_table_path(data_dir, "visit_history"),
        f"{scratch_dir}/table",
        f"{scratch_dir}/state",
    )


def featurize_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw extracts and build the feature table from the cleaned snapshot."""
    scratch_dir = make_scratch_path(spark, "featurize")
    ingestion.clean_extracts(
        spark, data_dir, get_table_path(data_dir, "alias_lines"), f"{scratch_dir}/clean"
    )
    return preparation.fit_features(
        spark, f"{scratch_dir}/clean", f"{scratch_dir}/table", f"{scratch_dir}/state"
    )


def fit_label_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit label encoding vocabularies for the categorical features and the target."""
    visits = FEATURE_TABLE.derive(load(spark, data_dir, "visit_history"))
    return vocabulary.fit_vocabularies(visits, FEATURE_TABLE.categories).drop("n_rows")


def fitted_state_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-member statistics using only the saved and reloaded fitted state."""
    visits = load(spark, data_dir, "visit_history")
    tables = _save_and_reload(
        spark, MODEL_INPUTS.fit(visits, home_cities=infer_home_cities(visits))
    ).tables
    member_stats = tables["member_spending"].rows
    for table, count_column in (
        ("user_specialty_freq", "n_specialties"),
        ("user_city_freq", "n_cities"),
    ):
        member_stats = member_stats.join(
            tables[table]
            .rows.groupBy("id_persona")
            .agg(count("*").alias(count_column)),
            "id_persona",
        )
    return member_stats.select(
        "id_persona", "n_rows", "n_specialties", "n_cities", *habits.SPENDING_STATS
    )


def transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all features for new visits using saved and reloaded state fitted on pre-cutoff visits."""
    train_visits, new_visits = split_visits_at_cutoff(spark, data_dir)
    return (
        _save_and_reload(spark, FEATURE_TABLE.fit(train_visits))
        .transform(new_visits)
        .select("txn_id", *FEATURE_TABLE.columns)
    )


def lookup_fitted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-member visit counts and spending statistics from pre-cutoff visits to new visits."""
    train_visits, new_visits = split_visits_at_cutoff(spark, data_dir)
    feature_set = MODEL_INPUTS.only(
        "user_specialty_freq", "user_city_freq", *habits.SPENDING_FEATURES
    )
    return (
        feature_set.fit(train_visits)
        .transform(new_visits)
        .select("txn_id", *feature_set.columns)
    )


def label_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode new visits with reloaded vocabularies, then decode the class codes back to names."""
    train_visits, new_visits = split_visits_at_cutoff(spark, data_dir)
    feature_set = FEATURE_TABLE.only(*features.CODE_COLUMNS)
    encoder = _save_and_reload(spark, feature_set.fit(train_visits)).encoder
    encoded = encoder.encode(feature_set.derive(new_visits)).select(
        "txn_id", *feature_set.columns, "n_unseen"
    )
    return encoder.decode(encoded, "establecimiento")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's label and feature vector, assembled in the saved column order."""
    visits = load(spark, data_dir, "visit_history")
    label_column = "establecimiento_encoded"
    features_df = (
        MODEL_INPUTS.only(*MODEL_INPUTS.columns, label_column)
        .fit(visits)
        .transform(visits)
    )
    columns_path = f"{make_scratch_path(spark, 'inputs')}/inputs.json"
    files.write_json(spark, columns_path, MODEL_INPUTS.columns)
    vector = features.feature_vector(
        features_df, tuple(files.read_json(spark, columns_path))
    )
    return features_df.select(
        "txn_id", vector.alias("features"), col(label_column).alias("label")
    )


def reindex_frequent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits to establishments with enough training rows, with their old and new class codes."""
    visits = load(spark, data_dir, "visit_history")
    class_mapping = files.write_table(
        vocabulary.frequent_classes(visits), make_scratch_path(spark, "classes")
    )
    filtered_visits = join_lookups(
        visits,
        [Lookup(measure_size(class_mapping), ["establecimiento"], "inner", "n_rows")],
        "txn_id",
    )
    return filtered_visits.select("txn_id", "establecimiento", "old_code", "new_code")


def _fit_transform(spark: SparkSession, data_dir: str, wanted: FeatureSet) -> DataFrame:
    visits = load(spark, data_dir, "visit_history")
    return wanted.fit(visits).transform(visits).select("txn_id", *wanted.columns)


def _save_and_reload(spark: SparkSession, fitted: FittedFeatures) -> FittedFeatures:
    state_dir = make_scratch_path(spark, "state")
    fitted.save(spark, state_dir)
    return FittedFeatures.load(spark, state_dir)
