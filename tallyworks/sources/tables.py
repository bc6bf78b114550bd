"""Schemas and readers for the jobs' source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tallyworks.sources.versions import Versions, resolve_read_path

SCHEMAS = {
    "companies": "id bigint, business_type int, is_active boolean",
    "company_orders": (
        "company_id bigint, orderid bigint, totalspend decimal(19,4), "
        "date_completed_localtime timestamp_ntz, userid bigint"
    ),
    "schools": "school_id string, sector string, payment_plan_enabled boolean, last_sales_cycle date",
    "loans": (
        "school_id string, original_loan_amount decimal(19,4), interest_rate decimal(9,6), "
        "loan_origination_date timestamp_ntz"
    ),
    "people": (
        "people_id string, medicaid_number string, agency_id_no string, "
        "last_name string, first_name string, middle_name string"
    ),
    "invoices": (
        "invoice_id string, invoice_number string, units decimal(12,2), service_facility string, "
        "payor_vendor_id string, vendor_name string"
    ),
    "claims": "invoice_id string, invoice_number string, procedure_code string, plan_name string",
    "journal_entries": (
        "invoice_id string, invoice_number string, people_id string, gl_code string, "
        "account_description string, je_num_short string, line_number int, cost_center_code string, "
        "cost_center_description string, month_order int, entry_year int, invoice_from_date timestamp_ntz, "
        "month_end date, debit_amount decimal(19,4), credit_amount decimal(19,4)"
    ),
    "roster": (
        "client_people_id string, child string, cin string, age int, program string, "
        "program_start date, program_end date, service_region string, facility string"
    ),
    "event_log": (
        "event_log_id string, people_id string, event_definition_id string, event_name string, "
        "actual_date timestamp_ntz, expiration_date timestamp_ntz, approved_date timestamp_ntz, "
        "staff_id string, approved_by string, program_name string, other_descriptions array<string>"
    ),
    "census": (
        "record_id bigint, age int, workclass string, fnlwgt int, education string, education_num int, "
        "marital_status string, occupation string, relationship string, race string, sex string, "
        "capital_gain int, capital_loss int, hours_per_week int, native_country string, income string"
    ),
    "contacts": (
        "row_id bigint, sheet_id bigint, area_no int, account_id bigint, cells array<string>, "
        "scope_field string"
    ),
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/{name}.parquet")
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named source tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_stored_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the current version of the Parquet table at ``path``, or return an empty DataFrame if there is none."""
    read_path = resolve_read_path(spark, path)
    partitions = Versions(spark, path).manifest(read_path) if read_path else {}
    if partitions is None:
        return spark.read.schema(schema).parquet(read_path)
    if not partitions:
        return create_literal_table(spark, [], schema)
    # These options let a single scan discover partition columns across directories in different versions.
    reader = spark.read.schema(schema).options(
        basePath=path, ignoreInvalidPartitionPaths=True
    )
    return reader.parquet(*partitions.values())


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from literals, such as job parameters.

    Unlike ``createDataFrame``, evaluating the result does not start a Python worker.
    """
    records = array(*[struct(*[lit(value) for value in row]) for row in rows])
    record_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(ArrayType(record_type)))
    )
