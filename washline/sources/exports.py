"""Read the businesses' warehouse exports, which have a dataset per business and use the shops' column names.

    <root>/CNPJ_<cnpj>_RAW/clientes/...
    <root>/CNPJ_<cnpj>_RAW/vendas/...
    <root>/CNPJ_<cnpj>_CAMPAIGN/message_history/...

Files from all businesses are read as one table, with ``cnpj`` extracted from each file's path. Customer IDs are
always read as strings, and malformed JSON lines are never silently converted to nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StructField, StructType

from washline.functions.columns import any_of
from washline.schemas import (
    EXPORTED_CUSTOMERS_SCHEMA,
    HISTORY_SCHEMA,
    TIMESTAMP,
    SALES_SCHEMA,
    STRING,
    struct,
)
from washline.sources.folders import Folder, VersionedOutput
from washline.sources.inputs import Inputs
from washline.sources.tables import Table

_JSON_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false"}


@dataclass(frozen=True)
class ExportSpec:
    """An exported table's location, source schema, target schema (``ours``) and target-to-source column mapping."""

    dataset: str
    table: str
    schema: StructType
    ours: StructType
    renamed: Mapping[str, str]

    def files(self, root: str) -> str:
        return f"{root.rstrip('/')}/CNPJ_*_{self.dataset}/{self.table}"

    def business(self) -> Column:
        """Extract ``cnpj`` from the file path.

        It is decoded twice because the path is a URI and directory names already encode a slash as ``%2F``.
        """
        segment = regexp_extract(
            "_metadata.file_path", f".*/CNPJ_([^/]*)_{self.dataset}/{self.table}/", 1
        )
        return _url_decode(_url_decode(segment))

    def columns(self, record: Column) -> dict[str, Column]:
        """Map an exported record to the target columns, except ``cnpj``. Values that fail to cast become null."""
        fields = (field for field in self.ours if field.name != "cnpj")
        return {
            field.name: record[self.renamed.get(field.name, field.name)].try_cast(
                field.dataType
            )
            for field in fields
        }


EXPORT_SPECS = {
    "shop_customers": ExportSpec(
        "RAW",
        "clientes",
        struct(
            id=STRING,
            nome=STRING,
            cpf=STRING,
            telefone=STRING,
            dataNascimento=TIMESTAMP,
            dataCadastro=TIMESTAMP,
        ),
        EXPORTED_CUSTOMERS_SCHEMA,
        {
            "name": "nome",
            "phone": "telefone",
            "birth_ts": "dataNascimento",
            "registered_ts": "dataCadastro",
        },
    ),
    "shop_sales": ExportSpec(
        "RAW",
        "vendas",
        struct(
            cpfCliente=STRING,
            data=TIMESTAMP,
            valor=DoubleType(),
            status=STRING,
            tipoPagamento=STRING,
        ),
        SALES_SCHEMA,
        {
            "cpf": "cpfCliente",
            "sold_at": "data",
            "amount": "valor",
            "payment_type": "tipoPagamento",
        },
    ),
    "message_history": ExportSpec(
        "CAMPAIGN",
        "message_history",
        struct(
            user_id=STRING,
            campaign_type=STRING,
            sent_at=TIMESTAMP,
            status=STRING,
            previous_status=STRING,
            message_content=STRING,
            phone=STRING,
            created_at=TIMESTAMP,
            updated_at=TIMESTAMP,
            metadata=struct(messageId=STRING, source=STRING),
        ),
        HISTORY_SCHEMA,
        {"customer_id": "user_id"},
    ),
}


def read_export_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table's JSON exports under ``root`` as ``(cnpj, line)`` rows. The result is empty if there are none.

    Also reads the ``<root>/<table>/cnpj=<cnpj>`` layout used by multi-business exports.
    """
    spec = EXPORT_SPECS[name]
    schema = struct(cnpj=STRING, line=STRING)
    dfs = []
    if Folder(spark, spec.files(root)).has_matches():
        dfs.append(_read_lines(spark.read, root, spec))
    partitioned_dir = Folder(spark, root) / spec.table
    if (partitioned_dir / "cnpj=*").has_matches():
        dfs.append(
            spark.read.schema(schema).text(partitioned_dir.path).fillna("", "cnpj")
        )
    return reduce(DataFrame.unionByName, dfs or [spark.createDataFrame([], schema)])


def parse_export(lines_df: DataFrame, name: str) -> DataFrame:
    """Parse each exported ``line``, adding the columns of table ``name`` and a validation ``outcome``.

    The outcome is the first that applies: ``bad_json`` (not exactly one complete JSON object), ``bad_time``
    (unparseable timestamp), ``bad_value`` (any other unparseable value), or ``ok``.
    """
    spec = EXPORT_SPECS[name]
    string_schema = struct(
        **dict.fromkeys([*spec.schema.names, "_corrupt_record"], STRING)
    )
    # Parse twice to detect invalid values: they are non-null as strings but null as their declared type.
    parsed_df = lines_df.withColumns(
        {
            "given": from_json("line", string_schema, _JSON_OPTIONS),
            "record": from_json("line", spec.schema, _JSON_OPTIONS),
        }
    )
    columns = spec.columns(col("record"))

    def is_unparseable(field: StructField) -> Column:
        return (
            col("given")[spec.renamed.get(field.name, field.name)].isNotNull()
            & columns[field.name].isNull()
        )

    is_object = col("line").rlike(r"(?s)\A\s*\{.*\}\s*\z") & expr(
        "json_array_length('[' || line || ']') <=> 1"
    )
    outcome = (
        when(~is_object | isnotnull("given._corrupt_record"), "bad_json")
        .when(
            any_of(
                is_unparseable(field)
                for field in spec.ours
                if field.dataType == TIMESTAMP
            ),
            "bad_time",
        )
        .when(
            any_of(
                is_unparseable(field) for field in spec.ours if field.dataType != STRING
            ),
            "bad_value",
        )
        .otherwise("ok")
    )
    return parsed_df.withColumns({**columns, "outcome": outcome}).drop(
        "given", "record"
    )


def with_business_exports(
    inputs: Inputs,
    root: str,
    file_format: str = "parquet",
    quarantine_dir: str | None = None,
) -> Inputs:
    """Return inputs that read customers, sales, history and the sales stream from the exports under ``root``.

    An invalid JSON line fails the job that reads it. If ``quarantine_dir`` is set, a table's invalid lines are instead
    written there on first access and filtered out. Streaming reads always fail on an invalid line.
    """

    def read_export(
        reader: DataFrameReader | DataStreamReader,
        name: str,
        quarantine_invalid: bool = False,
    ) -> DataFrame:
        spec = EXPORT_SPECS[name]
        if file_format != "json":
            return _read_columnar(reader, root, spec, file_format)
        parsed_df = parse_export(_read_lines(reader, root, spec), name)
        if quarantine_invalid:
            invalid_df = parsed_df.filter("outcome != 'ok'").select(
                "cnpj", "outcome", "line"
            )
            with VersionedOutput(
                Folder(inputs.spark, quarantine_dir) / name
            ).publishing() as version:
                Table(version, invalid_df.schema).append(invalid_df)
        on_invalid_expr = (
            "false"
            if quarantine_invalid
            else f"raise_error(concat(outcome, ' in the {name} export of ', cnpj))"
        )
        return parsed_df.filter(f"IF(outcome = 'ok', true, {on_invalid_expr})").select(
            *spec.ours.names
        )

    readers = {
        name: cache(
            partial(read_export, inputs.spark.read, name, quarantine_dir is not None)
        )
        for name in EXPORT_SPECS
    }
    return inputs.reading(**readers).streaming(
        shop_sales=partial(read_export, name="shop_sales")
    )


def _read_lines(
    reader: DataFrameReader | DataStreamReader, root: str, spec: ExportSpec
) -> DataFrame:
    return reader.text(spec.files(root)).select(
        spec.business().alias("cnpj"), col("value").alias("line")
    )


def _read_columnar(
    reader: DataFrameReader | DataStreamReader,
    root: str,
    spec: ExportSpec,
    file_format: str,
) -> DataFrame:
    # Customer IDs may be numeric or strings, so infer the customer schema from the files.
    df = reader.load(
        spec.files(root),
        file_format,
        None if "id" in spec.schema.names else spec.schema,
    )
    source_columns = {
        name: col(name) if name in df.columns else lit(None)
        for name in spec.schema.names
    }
    fields = (field for field in spec.ours if field.name != "cnpj")
    columns = (
        source_columns[spec.renamed.get(field.name, field.name)]
        .cast(field.dataType)
        .alias(field.name)
        for field in fields
    )
    return df.select(spec.business().alias("cnpj"), *columns)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
