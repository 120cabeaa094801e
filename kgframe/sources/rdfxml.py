"""Flat RDF/XML documents to triples.

Each document is parsed in a task with the standard-library XML parser (the document is the unit a
file reader would hand to one task anyway); Spark spreads the documents over the cluster and the
triples come back as ordinary rows. Supported: ``rdf:Description`` (or typed node) elements under
the root, named by ``rdf:about`` or ``rdf:nodeID``, whose property elements carry ``rdf:resource``,
``rdf:nodeID``, or text with an optional ``rdf:datatype`` or ``xml:lang``.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgframe.functions.terms import RDF, RDF_LANGSTRING, RDF_TYPE, TRIPLE_COLUMNS, XSD_STRING

XML_NS = "http://www.w3.org/XML/1998/namespace"
_ABOUT, _NODE_ID, _RESOURCE, _DATATYPE = (f"{{{RDF}}}{a}" for a in ("about", "nodeID", "resource", "datatype"))
_LANG = f"{{{XML_NS}}}lang"
_DESCRIPTION = f"{{{RDF}}}Description"

TRIPLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIPLE_COLUMNS])
_OUT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("well_formed", T.BooleanType())]
    + [T.StructField("triples", T.ArrayType(TRIPLE_SCHEMA))]
)
_OUT_ARROW = pa.schema(
    {"file_name": pa.string(), "well_formed": pa.bool_(), "triples": pa.list_(pa.struct({c: pa.string() for c in TRIPLE_COLUMNS}))}
)
#: Characters of XML parsed at once.
_STRETCH = 1_000_000


def _iri(tag: str) -> str:
    """``{namespace}local`` to the full IRI ``namespace + local``."""
    return tag[1:].replace("}", "", 1) if tag.startswith("{") else tag


def document_triples(text: str) -> list[tuple] | None:
    """Triples of one flat RDF/XML document, in document order; None when it is not well-formed."""
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    out = []
    root_lang = root.get(_LANG)
    for node in root:
        if node.get(_ABOUT) is not None:
            s, s_kind = node.get(_ABOUT), "iri"
        elif node.get(_NODE_ID) is not None:
            s, s_kind = node.get(_NODE_ID), "blank"
        else:
            continue
        if node.tag != _DESCRIPTION:
            out.append((s, s_kind, RDF_TYPE, _iri(node.tag), "iri", None, None))
        node_lang = node.get(_LANG, root_lang)
        for prop in node:
            p = _iri(prop.tag)
            if prop.get(_RESOURCE) is not None:
                out.append((s, s_kind, p, prop.get(_RESOURCE), "iri", None, None))
            elif prop.get(_NODE_ID) is not None:
                out.append((s, s_kind, p, prop.get(_NODE_ID), "blank", None, None))
            else:
                value = prop.text or ""
                lang = prop.get(_LANG, node_lang)
                if prop.get(_DATATYPE) is not None:
                    out.append((s, s_kind, p, value, "literal", prop.get(_DATATYPE), None))
                elif lang:
                    out.append((s, s_kind, p, value, "literal", RDF_LANGSTRING, lang.lower()))
                else:
                    out.append((s, s_kind, p, value, "literal", XSD_STRING, None))
    return out


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results leave after each stretch of XML, since triples take many times the memory of their text."""
    for batch in batches:
        parsed, size = [], 0
        for name, xml in zip(batch.column("file_name"), batch.column("xml")):
            text = xml.as_py()
            rows = document_triples(text) if text is not None else None
            triples = [dict(zip(TRIPLE_COLUMNS, r)) for r in (rows or [])]
            parsed.append({"file_name": name.as_py(), "well_formed": rows is not None, "triples": triples})
            size += len(text or "")
            if size > _STRETCH:
                yield pa.RecordBatch.from_pylist(parsed, _OUT_ARROW)
                parsed, size = [], 0
        if parsed:
            yield pa.RecordBatch.from_pylist(parsed, _OUT_ARROW)


def parse_rdfxml_documents(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Per document: ``file_name``, ``well_formed`` and its ``triples`` as an array of structs."""
    return docs.select("file_name", F.col(xml_col).alias("xml")).mapInArrow(_parse_batches, _OUT_SCHEMA)


def rdfxml_triples(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """One row per property element of every well-formed document, with ``file_name``."""
    return parse_rdfxml_documents(docs, xml_col).select("file_name", F.inline("triples"))


def read_rdfxml(spark, path: str) -> DataFrame:
    """Flat RDF/XML files (file, folder or glob) to triples with ``file_name``."""
    docs = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("xml"))
    return rdfxml_triples(docs)


#: Everything up to the end of the root's start tag: declarations, comments and the tag with its prefix.
_HEAD = re.compile(
    r"""(?s)(?:\ufeff|\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*"""
    r"""<((?:[^\s<>/:]+:)?)RDF(?=[\s>])(?:[^>"']|"[^"]*"|'[^']*')*>"""
)
#: Tags before which the root must start.
_HEAD_TAGS = 1000


def read_rdfxml_dump(spark: SparkSession, path: str) -> DataFrame:
    """One large RDF/XML file to triples, read by many tasks.

    The file is cut after ``</rdf:Description>`` tags, wherever its blocks begin and end, and each piece is
    parsed under the start of the root element, which declares the prefixes. A file in several parts is
    read as well when each part starts with the same root. The file must be well-formed: a piece that is
    not fails the job. Its end tags must not stand in comments or CDATA sections.
    """
    tags = spark.read.option("lineSep", ">").text(path).take(_HEAD_TAGS)
    found = _HEAD.match(">".join(tag.value for tag in tags) + ">")
    if found is None:
        raise ValueError(f"no rdf:RDF element at the start of {path}")
    head, prefix = found.group(0), found.group(1)
    end, root_end = f"</{prefix}Description>", f"</{prefix}RDF"

    def parse(pieces: list[str]) -> pd.DataFrame:
        triples = document_triples(head + "".join(pieces) + root_end + ">")
        if triples is None:
            raise ValueError(f"not well-formed RDF/XML near {pieces[0][:200]!r}")
        return pd.DataFrame(triples, columns=TRIPLE_COLUMNS, dtype=object)

    def parse_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces, size = [], 0
            for text in batch["value"]:
                text = text.removeprefix(head)
                after = text.rfind(root_end)
                pieces.append(text + end if after < 0 else text[:after])
                size += len(text)
                if size > _STRETCH:
                    yield parse(pieces)
                    pieces, size = [], 0
            if pieces:
                yield parse(pieces)

    return spark.read.option("lineSep", end).text(path).mapInPandas(parse_pieces, TRIPLE_SCHEMA)
