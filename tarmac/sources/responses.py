"""Response texts of the feed, parsed with every field that their records have.

The schema is found in the data: each text is parsed once into a variant, and the variants' schemas are
merged by an aggregate inside the tasks. Declared fields keep their declared types whatever the feed
sends; fields that no schema declares take the type that all their values share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, FractionalType, LongType, StringType, StructField, StructType

from tarmac.sources.schemas import LANDING_KEYS, PAGE_SCHEMA, RECORD_SCHEMA, flat_fields


def found_schema(texts: DataFrame, column: str) -> DataType:
    """The merged schema of all JSON texts in a column; a malformed text fails the job."""
    found = texts.agg(F.schema_of_variant_agg(F.parse_json(column))).first()[0]
    return DataType.fromDDL(found.replace("OBJECT<", "STRUCT<"))


def _landed_type(found: DataType) -> DataType:
    """Numbers with a fraction are doubles; values without a type of their own, or of several, are text."""
    if isinstance(found, StructType):
        return StructType([StructField(f.name, _landed_type(f.dataType)) for f in found.fields])
    if isinstance(found, ArrayType):
        return ArrayType(_landed_type(found.elementType))
    if isinstance(found, FractionalType):
        return DoubleType()
    return found if isinstance(found, (LongType, BooleanType)) else StringType()


def with_undeclared(declared: StructType, found: DataType) -> StructType:
    """The declared fields in their order, then those that were only found; objects that both have are merged."""
    others = {f.name: f.dataType for f in found.fields} if isinstance(found, StructType) else {}
    fields = []
    for f in declared.fields:
        own = others.pop(f.name, None)
        fields.append(StructField(f.name, with_undeclared(f.dataType, own)) if isinstance(f.dataType, StructType) else f)
    return StructType([*fields, *(StructField(name, _landed_type(kind)) for name, kind in others.items())])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Pages with ``pagination`` and ``data`` parsed from the column ``response``; the other columns stay.

    Two fields whose flat names are equal but for case, or equal to a landing key, cannot land together and fail here.
    """
    found = found_schema(responses, "response")
    records = next((f.dataType.elementType for f in getattr(found, "fields", ()) if f.name == "data" and isinstance(f.dataType, ArrayType)), None)
    record = with_undeclared(RECORD_SCHEMA, records)
    names = [*LANDING_KEYS, *(name for name, _ in flat_fields(record))]
    if clashing := sorted({n for n in names if [x.lower() for x in names].count(n.lower()) > 1}):
        raise ValueError(f"fields of the feed would land under one name: {clashing}")
    schema = StructType([PAGE_SCHEMA["pagination"], StructField("data", ArrayType(record))])
    page = F.from_json("response", schema, {"mode": "FAILFAST"})
    return responses.withColumn("_page", page).select(*[c for c in responses.columns if c != "response"], "_page.pagination", "_page.data")

