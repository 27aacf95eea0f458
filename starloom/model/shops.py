"""The two source systems, a music store and a goods store, and access to their tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import get_session_for_size
from starloom.sources.paths import StoragePath
from starloom.sources.systems import ParquetSource, find_missing_columns
from starloom.sources.warehouse import Release, Warehouse

SOURCE = "sourcesystemkey"


@dataclass(frozen=True)
class Shop:
    """A source system's labels and the mapping from logical to physical table and column names."""

    code: str
    display_name: str
    description: str
    extract_prefix: str
    raw_prefix: str
    headers: str
    lines: str
    customers: str
    employees: str
    products: str
    groups: str
    document_id: str
    document_date: str
    product_id: str
    product_name: str
    group_id: str
    group_name: str


MUSIC = Shop(
    code="CHN",
    display_name="Music store",
    description="Digital Music Store",
    extract_prefix="music_",
    raw_prefix="cnk",
    headers="music_invoice",
    lines="music_invoiceline",
    customers="music_customer",
    employees="music_employee",
    products="music_track",
    groups="music_genre",
    document_id="invoiceid",
    document_date="invoicedate",
    product_id="trackid",
    product_name="name",
    group_id="genreid",
    group_name="name",
)

GOODS = Shop(
    code="NWD",
    display_name="Goods store",
    description="Physical Goods Store",
    extract_prefix="goods_",
    raw_prefix="nw",
    headers="goods_orders",
    lines="goods_order_details",
    customers="goods_customers",
    employees="goods_employees",
    products="goods_products",
    groups="goods_categories",
    document_id="orderid",
    document_date="orderdate",
    product_id="productid",
    product_name="productname",
    group_id="categoryid",
    group_name="categoryname",
)

SHOPS = (MUSIC, GOODS)

_EMPLOYEE_COLUMNS = """employeeid bigint, lastname string, firstname string, title string,
    reportsto bigint, birthdate string, hiredate string, city string, country string"""

# Extract schemas. Ids are unique in master tables. Headers and lines can contain duplicates, and
# header rows with the same id are identical. Referential integrity is not guaranteed.
EXTRACT_SCHEMAS = {
    "music_customer": """customerid bigint, firstname string, lastname string, company string,
        address string, city string, state string, postalcode string, country string,
        phone string, fax string, email string, supportrepid bigint""",
    "music_employee": _EMPLOYEE_COLUMNS,
    "music_genre": "genreid bigint, name string",
    "music_track": """trackid bigint, name string, albumid bigint, genreid bigint,
        composer string, milliseconds bigint, unitprice double""",
    "music_invoice": """invoiceid bigint, customerid bigint, invoicedate string,
        billingaddress string, billingcity string, billingcountry string, total double,
        entrytime string""",
    "music_invoiceline": """invoicelineid bigint, invoiceid bigint, trackid bigint,
        unitprice double, quantity bigint""",
    "goods_customers": """customerid string, companyname string, contactname string,
        address string, city string, region string, postalcode string, country string,
        phone string, fax string""",
    "goods_employees": f"{_EMPLOYEE_COLUMNS}, notes string, photo binary",
    "goods_categories": """categoryid bigint, categoryname string, description string,
        picture binary""",
    "goods_products": """productid bigint, productname string, categoryid bigint,
        quantityperunit string, unitprice double, unitsinstock bigint, discontinued string,
        leadtime bigint, updatedby string""",
    "goods_orders": """orderid bigint, customerid string, employeeid bigint, orderdate string,
        requireddate string, shippeddate string, shipvia bigint, freight double, shipname string,
        shipaddress string, shipcity string, shippostalcode string, shipcountry string,
        entrytime string""",
    "goods_order_details": """orderid bigint, productid bigint, unitprice double,
        quantity bigint, discount double""",
}


class ShopTables:
    """The shops' twelve tables by extract name, such as ``tables["goods_orders"]``.

    ``largest_bytes`` is the on-disk size of the largest table, if known.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        largest_bytes: int = 0,
    ):
        self.spark = spark
        self.largest_bytes = largest_bytes
        self._read = cache(read)

    def __getitem__(self, name: str) -> DataFrame:
        error_columns = {
            column: F.raise_error(f"{name} has no column {column}").cast(dtype)
            for column, dtype in self.absent(name).items()
        }
        return (
            self._read(name).withColumns(error_columns)
            if error_columns
            else self._read(name)
        )

    def absent(self, name: str) -> dict[str, str]:
        """Return the expected columns that are missing from a table, mapped to their types."""
        actual = {column.lower() for column in self._read(name).columns}
        expected = (column.split() for column in EXTRACT_SCHEMAS[name].split(","))
        return {column: dtype for column, dtype in expected if column not in actual}

    def replacing(self, overrides: Mapping[str, DataFrame]) -> ShopTables:
        """Return a copy in which the tables in ``overrides`` replace the originals."""

        def read(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self._read(name)

        return ShopTables(self.spark, read, self.largest_bytes)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> ShopTables:
        """Open a directory of ``<name>.parquet`` extracts, or the raw layer of a warehouse root.

        Extracts are read with `EXTRACT_SCHEMAS`. A column missing from any file is never read as
        null: a job that uses it fails with an error naming the table and column. All extracts share
        the session that `get_session_for_size` returns for the largest, since any of them may be
        joined to it.
        """
        if (StoragePath(spark, data_dir) / "releases").exists():
            return cls.landed(Warehouse(spark, data_dir).release())
        extracts = (
            StoragePath(spark, f"{data_dir}/{name}.parquet") for name in EXTRACT_SCHEMAS
        )
        largest_bytes = max(extract.size() for extract in extracts)
        spark = get_session_for_size(spark, largest_bytes)

        def read(name: str) -> DataFrame:
            path = f"{data_dir}/{name}.parquet"
            df = spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(path)
            missing_columns = find_missing_columns(df, path)
            return df.drop(*missing_columns) if missing_columns else df

        return cls(spark, read, largest_bytes)

    @classmethod
    def landed(cls, release: Release) -> ShopTables:
        """Open the raw tables of a warehouse release, whose dates are already timestamps.

        They share the session that `get_session_for_size` returns for the largest, since a join or
        union runs in the session of its first table, however small that table is.
        """
        names = release.tables.keys() & map(raw_table_name, EXTRACT_SCHEMAS)
        largest_bytes = max(map(release.size, names), default=0)
        spark = get_session_for_size(release.warehouse.spark, largest_bytes)
        return cls(
            spark, lambda name: release.read(raw_table_name(name), spark), largest_bytes
        )


def raw_table_name(extract: str) -> str:
    """Return an extract's raw-layer table name: ``goods_orders`` becomes ``nw_raw_orders``."""
    (shop,) = (shop for shop in SHOPS if extract.startswith(shop.extract_prefix))
    return f"{shop.raw_prefix}_raw_{extract.removeprefix(shop.extract_prefix)}"


def extract_source(spark: SparkSession, data_dir: str, shop: Shop) -> ParquetSource:
    """Return a source that discovers a shop's tables in a directory of extracts."""
    return ParquetSource(spark, shop.raw_prefix, data_dir, shop.extract_prefix)
