"""Publishing results by name and masking fields tagged as personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import mask_pii

# Field metadata key that marks a column as personal data.
PII_TAG = "pii"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL users as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def tag_pii(df: DataFrame, *columns: str) -> DataFrame:
    """Mark ``columns`` as personal data in the schema metadata."""
    return df.select(*[F.col(c).alias(c, metadata={PII_TAG: True}) if c in columns else F.col(c) for c in df.columns])


def mask_tagged(df: DataFrame) -> DataFrame:
    """Mask every string column tagged as personal data, keeping its name and tag."""
    cols = []
    for field in df.schema.fields:
        if field.metadata.get(PII_TAG) and field.dataType.simpleString() == "string":
            cols.append(mask_pii(F.col(field.name)).alias(field.name, metadata=field.metadata))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
