"""Records out of landed export documents, as rows of raw text.

An XML export holds its records as ``<ENTITY>`` elements, one or more in a
message, in envelopes of several kinds, so they are found at any depth; a JSON
export has lower-case keys, an optional ``data`` wrapper, and may carry a single
object where a list is expected.  Both are parsed with Spark's
own parsers and a declared all-string schema (never inferred, so ``007``
stays ``007``): ``from_xml`` for XML and ``try_parse_json`` with
``try_variant_get`` for JSON, which keeps numbers exact.

Each landed file is one row, and its records are exploded with their 1-based
position (``record_no``); parallelism therefore comes from many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fields import text
from .triage import XML_OPTIONS, is_ok

S = T.StringType()


def xml_struct(tags, attributes: bool = True, nested: dict | None = None) -> T.StructType:
    """All-string struct for an element: each tag as a child and as an attribute."""
    fields = []
    for tag in tags:
        fields.append(T.StructField(tag, S))
        if attributes:
            fields.append(T.StructField("_" + tag, S))
    for tag, dtype in (nested or {}).items():
        fields.append(T.StructField(tag, dtype))
    return T.StructType(fields)


def xml_elements(entity: str) -> Column:
    """The source text of all elements of one name in column ``text``, in document order.

    Comments and CDATA sections between records are matched too and left out,
    so that nothing inside them counts as a record.
    """
    pattern = rf"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<{entity}(?:\s[^>]*)?(?:/>|(?<!/)>.*?</{entity}\s*>)"
    return F.filter(F.regexp_extract_all(F.col("text"), F.lit(pattern), F.lit(0)), lambda found: ~found.startswith("<!"))


def xml_records(files: DataFrame, entity: str, record: T.StructType, keep=()) -> DataFrame:
    """Explode ``<ENTITY>`` records of XML files; columns: keep..., record_no, r (struct)."""
    return (files.select(*keep, F.posexplode(F.when(is_ok(), xml_elements(entity))).alias("pos", "element"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("record_no"),
                    F.from_xml(F.col("element"), record, XML_OPTIONS).alias("r")))


def vlist(v: Column, path: str) -> Column:
    """The list at ``path`` of a variant; a single object becomes a one-element list."""
    as_list = F.try_variant_get(v, path, "array<variant>")
    single = F.array(F.try_variant_get(v, path, "variant"))
    return F.coalesce(as_list, F.array_compact(single))


def json_message_records(files: DataFrame, entity: str, keep=()) -> DataFrame:
    """Explode ``tallymessage[].<entity>`` objects of JSON files; columns: keep..., record_no, v."""
    doc = F.try_parse_json(F.col("text"))
    msgs = F.concat(*[vlist(doc, f"$.{path}") for path in ("data.tallymessage", "tallymessage", "data.collection",
                                                           "collection")])
    recs = F.flatten(F.transform(msgs, lambda m: vlist(m, f"$.{entity}")))
    recs = F.when(is_ok(), recs)
    return (files.select(*keep, F.posexplode_outer(F.coalesce(recs, F.array())).alias("pos", "v"))
            .filter(F.col("v").isNotNull())
            .select(*keep, (F.col("pos") + 1).cast("int").alias("record_no"), "v"))


def vtext(v: Column, key: str) -> Column:
    """A JSON value as text (numbers keep their exact digits)."""
    return F.try_variant_get(v, "$['" + key.replace("'", "\\'") + "']", "string")


def xml_field(r: Column, tag: str, attribute: bool = True, default=None) -> Column:
    """Child text, else the attribute of the same name, else ``default``."""
    return text(r[tag], r["_" + tag] if attribute else None, default)


def raw_fields(fmt: str, rec: Column, tags, defaults: dict | None = None) -> list[Column]:
    """Raw text of each tag for one record: XML child-then-attribute, or JSON lower-case key."""
    defaults = defaults or {}
    out = []
    for tag in tags:
        if fmt == "xml":
            out.append(xml_field(rec, tag, True, defaults.get(tag)).alias(tag))
        else:
            out.append(text(vtext(rec, tag.lower()), None, defaults.get(tag)).alias(tag))
    return out


def entity_records(files: DataFrame, entity: str, tags, keep=("file_id", "company", "landed_at")) -> DataFrame:
    """Records of one master entity from XML and JSON files as one flat all-string table.

    ``files`` are triaged rows (``text``, ``fmt`` and ``status`` columns);
    only files whose status is ok contribute records.  Output columns:
    keep..., record_no, and one raw text column per tag (null when absent or
    empty).
    """
    keep = list(keep)
    xml = xml_records(files.filter(F.col("fmt") == "xml"), entity, xml_struct(tags), keep)
    xml = xml.select(*keep, "record_no", *raw_fields("xml", F.col("r"), tags))
    js = json_message_records(files.filter(F.col("fmt") == "json"), entity.lower(), keep)
    js = js.select(*keep, "record_no", *raw_fields("json", F.col("v"), tags))
    return xml.unionByName(js)
