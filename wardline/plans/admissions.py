"""Jobs that load and maintain the patients, admissions and diagnoses tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import cached, run_concurrently
from wardline.functions.sql import literal, to_named_columns
from wardline.operators import quality, timeline
from wardline.operators.keyed import get_latest_per_key, find_upserts
from wardline.schema import (
    ADMISSION_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    STORED_ADMISSION_SCHEMA,
    TABLE_SCHEMAS,
)
from wardline.sources.incremental import AppendTable, KeyedTable
from wardline.sources.store import Store
from wardline.sources.tables import DataDir, read_table

STORED_ADMISSIONS = KeyedTable(
    "admissions", STORED_ADMISSION_SCHEMA, key=("admission_id",)
)
REJECTED_MESSAGES = AppendTable(
    "quarantine", f"{TABLE_SCHEMAS['admission_feed']}, status string"
)


def load_outcome_tables(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three tables with the rows that satisfy their constraints, and return row counts by status.

    Invalid rows are written to ``<table>_rejected`` with a reason. Parent tables load first, so rejections cascade.
    """
    table_rules = (
        quality.PATIENT_RULES,
        quality.ADMISSION_RULES,
        quality.DIAGNOSIS_RULES,
    )
    inputs = [read_table(spark, data_dir, rules.name) for rules in table_rules]
    duplicate_key_dfs = list(map(quality.repeated_keys, inputs, table_rules))
    keys_are_unique = run_concurrently(
        spark, (duplicate_keys.isEmpty for duplicate_keys in duplicate_key_dfs)
    )
    loaded, statuses = {}, []
    with Store(spark, output_dir).commit() as version:
        for rules, df, duplicate_keys, is_unique in zip(
            table_rules, inputs, duplicate_key_dfs, keys_are_unique
        ):
            parent_df = loaded[rules.parent.name] if rules.parent else None
            with cached(
                quality.with_load_status(
                    df, rules, parent_df, None if is_unique else duplicate_keys
                )
            ) as validated:
                outputs = {
                    rules.name: validated.filter("status = 'loaded'").drop("status"),
                    f"{rules.name}_rejected": validated.filter("status <> 'loaded'"),
                }
                loaded[rules.name], rejected = version.write_tables(**outputs).values()
            name = f"{literal(rules.name)} AS table_name"
            statuses += [
                loaded[rules.name].selectExpr(name, "'loaded' AS status"),
                rejected.selectExpr(name, "status"),
            ]
    return (
        reduce(DataFrame.union, statuses)
        .groupBy("table_name", "status")
        .agg(*to_named_columns(n="count(*)"))
    )


def _load_current_admissions(store: Store, data_dir: DataDir) -> DataFrame:
    """Read the stored admissions, falling back to the source table in ``data_dir`` if the store is new."""
    if store.versions:
        return STORED_ADMISSIONS.read(store)
    source = read_table(store.spark, data_dir, "admissions")
    return source.selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS sent_at", "bigint(NULL) AS message_id"
    )


def relabel_outcomes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Recompute stored admission outcomes from each patient's timeline, and return the updated table.

    Hospitals leave many readmissions unlabelled. The update is atomic and idempotent.
    """
    store = Store(spark, output_dir)
    with store.commit() as version:
        STORED_ADMISSIONS.rewrite(
            version, timeline.derive_outcomes(_load_current_admissions(store, data_dir))
        )
    return STORED_ADMISSIONS.read(store).select(*ADMISSION_COLUMNS)


def _read_validated_messages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    messages = read_table(spark, data_dir, "admission_feed").distinct()
    return quality.with_message_status(
        messages, read_table(spark, data_dir, "patients")
    )


def _get_accepted_messages(validated: DataFrame) -> DataFrame:
    return quality.with_typed_dates(validated.filter("status = 'ok'").drop("status"))


def _rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("status <> 'ok'")


def validate_admission_feed(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into typed ``accepted`` and raw ``quarantine`` tables, and return each message's status."""
    with Store(spark, output_dir).commit() as version, cached(
        _read_validated_messages(spark, data_dir)
    ) as validated:
        accepted, rejected = version.write_tables(
            accepted=_get_accepted_messages(validated), quarantine=_rejected(validated)
        ).values()
    accepted_statuses = accepted.selectExpr(
        "message_id",
        "admission_id",
        "'ok' AS status",
        "admission_date",
        "discharge_date",
    )
    return accepted_statuses.unionByName(
        rejected.select("message_id", "admission_id", "status"),
        allowMissingColumns=True,
    )


def upsert_admissions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid feed messages into the stored admissions, quarantine the rest, and return the updated table.

    Each row tracks its source message, so a late or replayed message never overwrites a newer one.
    ``quarantine`` is append-only and holds each rejected message once.
    """
    store = Store(spark, output_dir)
    current = _load_current_admissions(store, data_dir)
    with store.commit(incremental=True) as version, cached(
        _read_validated_messages(spark, data_dir)
    ) as validated:
        latest = get_latest_per_key(
            _get_accepted_messages(validated), "admission_id", MESSAGE_ORDER_COLUMNS
        )
        stored_lineage = current.filter("message_id IS NOT NULL").select(
            "admission_id", *MESSAGE_ORDER_COLUMNS
        )
        upserts = find_upserts(
            stored_lineage, latest, "admission_id", MESSAGE_ORDER_COLUMNS
        )
        if store.versions:
            merge = partial(STORED_ADMISSIONS.replace, store, version, upserts)
        else:
            unchanged = current.join(upserts, "admission_id", "left_anti")
            merge = partial(
                STORED_ADMISSIONS.rewrite,
                version,
                unchanged.unionByName(upserts.drop("replaced")),
            )
        newly_rejected = _rejected(validated).join(
            REJECTED_MESSAGES.read(store), "message_id", "left_anti"
        )
        run_concurrently(
            spark, [merge, partial(REJECTED_MESSAGES.append, version, newly_rejected)]
        )
    return STORED_ADMISSIONS.read(store).drop("sent_at")
