"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform, translate, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used repeatedly or inside lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any with the same names. The struct is evaluated once."""
    field_names = df.select(struct_col).schema[0].dataType.names
    other_columns = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*field_names).columns
    ]
    return df.select(*other_columns, inline(array(struct_col)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a key that identifies a document even if ``doc_id`` is null or duplicated. Struct joins are null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``document`` key, to avoid column name collisions in joins."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))
