"""Definitions of the denormalized sale record and the star schema it is loaded into."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

Columns = Mapping[str, str]
"""Mapping of column name to SQL type, in table order."""


def to_ddl(columns: Columns) -> str:
    """Return a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension definition: its source fields in the sale record and its natural key."""

    name: str
    fields: Columns
    key: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        """The surrogate key column name, shared by the dimension and fact tables."""
        return f"{self.name}_id"

    @property
    def attributes(self) -> tuple[str, ...]:
        """The fields that are not part of the natural key."""
        return tuple(name for name in self.fields if name not in self.key)

    @property
    def columns(self) -> Columns:
        return {self.id: "bigint", **self.fields}

    @property
    def has_key(self) -> str:
        """A SQL predicate that is true when all natural key columns are non-null."""
        return "(" + " AND ".join(f"{name} IS NOT NULL" for name in self.key) + ")"

    def keys_only(self) -> "Dimension":
        """Return a copy without attributes, which only maps natural keys to surrogate keys."""
        return replace(self, fields={name: self.fields[name] for name in self.key})


CUSTOMER = Dimension(
    "customer",
    fields={
        "customer_first_name": "string",
        "customer_last_name": "string",
        "customer_age": "int",
        "customer_email": "string",
        "customer_country": "string",
        "customer_postal_code": "string",
        "customer_pet_type": "string",
        "customer_pet_name": "string",
        "customer_pet_breed": "string",
    },
    key=("customer_email",),
)

SELLER = Dimension(
    "seller",
    fields={
        "seller_first_name": "string",
        "seller_last_name": "string",
        "seller_email": "string",
        "seller_country": "string",
        "seller_postal_code": "string",
    },
    key=("seller_email",),
)

PRODUCT = Dimension(
    "product",
    fields={
        "product_name": "string",
        "product_category": "string",
        "product_release_date": "date",
        "product_brand": "string",
        "product_color": "string",
        "product_size": "string",
        "product_price": "double",
        "product_quantity": "int",
        "pet_category": "string",
        "product_weight": "double",
        "product_material": "string",
        "product_description": "string",
        "product_rating": "double",
        "product_reviews": "int",
        "product_expiry_date": "date",
    },
    key=(
        "product_name",
        "product_category",
        "product_release_date",
        "product_brand",
        "product_color",
        "product_size",
    ),
)

STORE = Dimension(
    "store",
    fields={
        "store_name": "string",
        "store_location": "string",
        "store_city": "string",
        "store_state": "string",
        "store_country": "string",
        "store_phone": "string",
        "store_email": "string",
    },
    key=("store_email", "store_phone"),
)

SUPPLIER = Dimension(
    "supplier",
    fields={
        "supplier_name": "string",
        "supplier_contact": "string",
        "supplier_email": "string",
        "supplier_phone": "string",
        "supplier_address": "string",
        "supplier_city": "string",
        "supplier_country": "string",
    },
    key=("supplier_email",),
)

DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
KEY_FIELDS = tuple(name for dimension in DIMENSIONS for name in dimension.key)
KEY_MAPS = tuple(dimension.keys_only() for dimension in DIMENSIONS)

# Defaults for the product's natural key when brand, color or size is missing.
KEY_DEFAULTS = {
    "product_brand": "Unknown",
    "product_color": "Unknown",
    "product_size": "Standard",
}

# Typed sale fields. The three sale_*_id fields are point-of-sale system IDs, not warehouse surrogate keys.
SALE_FIELDS: Columns = {
    **{
        name: sql_type
        for dimension in DIMENSIONS
        for name, sql_type in dimension.fields.items()
    },
    "sale_date": "date",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "double",
}

MEASURES = ("sale_quantity", "sale_total_price")

# Raw record schema for files and messages: all strings, starting with the record's ID in the source file.
RAW_RECORD_SCHEMA: Columns = dict.fromkeys(("id", *SALE_FIELDS), "string")

STAGED_SALES_SCHEMA: Columns = {
    "row_key": "bigint",
    "source_id": "bigint",
    **SALE_FIELDS,
}

MESSAGES_SCHEMA: Columns = {
    "seq": "bigint",
    "sent_at": "timestamp",
    "payload": "string",
}

FACT_TABLE = "fact_sales"

FACTS_SCHEMA: Columns = {
    "sale_id": "bigint",
    **{dimension.id: "bigint" for dimension in DIMENSIONS},
    "sale_date": "date",
    "sale_quantity": "int",
    "sale_total_price": "double",
    "source_id": "bigint",
}

# Lineage columns trace a fact to its staged row and that row's source, or to its message. Older facts have neither.
FACT_LINEAGE_SCHEMA: Columns = {
    "row_key": "bigint",
    "file_name": "string",
    "record_no": "bigint",
    "digest": "bigint",
    "seq": "bigint",
}
FACTS_WITH_LINEAGE_SCHEMA: Columns = {**FACTS_SCHEMA, **FACT_LINEAGE_SCHEMA}

# Character limit for every string column in the star schema except the product description.
MAX_TEXT_LENGTH = 50
LENGTH_LIMITED_COLUMNS = tuple(
    name
    for name, sql_type in SALE_FIELDS.items()
    if sql_type == "string" and name != "product_description"
)

# The natural keys of these dimensions are NOT NULL; a store's email and phone are optional.
REQUIRED_DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, SUPPLIER)
