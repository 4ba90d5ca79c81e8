"""Sample test data. All people, reports and malformed payloads here are synthetic."""

import base64
import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formleaf import schemas
from tests.support.shape import known_baseline_rows

JULY_TIMESTAMP = datetime(2024, 7, 1, 23, 30, tzinfo=timezone.utc)


def leaf_xml(field, value):
    return f'<Primitive field="{field}">{escape(value)}</Primitive>'


def section_xml(field, *children, tag="CompoundRecord", **answers):
    field_attr = f' field="{field}"' if field else ""
    leaves = "".join(leaf_xml(name, value) for name, value in answers.items())
    return f"<{tag}{field_attr}>{leaves}{''.join(children)}</{tag}>"


def person_xml(**details):
    return section_xml("Person", section_xml("Details", tag="SimpleRecord", **details))


def report(root_id, *sections, **answers):
    return (
        f'<StoredReport ID="{root_id}"><DefaultPoleReportData><ExportedDocument><Document>'
        f"<DocumentBody>{section_xml(None, *sections, **answers)}</DocumentBody>"
        "</Document></ExportedDocument></DefaultPoleReportData></StoredReport>"
    )


TWO_PEOPLE_XML = """<StoredReport ID="R1" type="Form_VA">
  <UserDetails><Primitive field="Badge">B7</Primitive></UserDetails>
  <DefaultPoleReportData>
    <ExportedDocument><Document><DocumentBody>
      <CompoundRecord ID="C1">
        <Primitive field="IncidentDate" kind="SingleValue"> 2024-01-05 </Primitive>
        <Primitive field="StormURN" kind="SingleValue">007</Primitive>
        <Primitive field="IncidentForce" kind="Structured" text="North">
          <StructuredPickItem><PickValue name="Code">N</PickValue></StructuredPickItem>
        </Primitive>
        <Primitive field="EnteredBy"/>
        <CompoundRecord ID="P1" field="Person">
          <SimpleRecord field="Details">
            <Primitive field="Forename">Ann</Primitive>
            <Primitive field="Surname">Young</Primitive>
            <Primitive field="Involvement">Subject</Primitive>
          </SimpleRecord>
        </CompoundRecord>
        <CompoundRecord ID="L1" field="Location">
          <Primitive field="Town">Exampleton</Primitive>
        </CompoundRecord>
        <CompoundRecord ID="P2" field="Person">
          <SimpleRecord field="Details">
            <Primitive field="Forename">Zed</Primitive>
            <Primitive field="Surname">Abel</Primitive>
            <Primitive field="Involvement">Reporter</Primitive>
          </SimpleRecord>
        </CompoundRecord>
        <CompoundRecord field="VAQuestions">
          <Primitive field="SelfHarm" kind="Structured" text="No"/>
        </CompoundRecord>
      </CompoundRecord>
    </DocumentBody></Document></ExportedDocument>
    <List field="trees" size="0"/>
  </DefaultPoleReportData>
</StoredReport>"""

_PICK_LIST_XML = """<r>
  <Primitive field="Sex" text="Female"><StructuredPickItem><PickValue name="Code"> F </PickValue>
    <PickValue name="Code">M</PickValue><PickValue name="Value"/></StructuredPickItem>
    <StructuredPickItem><PickValue name="Code">X</PickValue></StructuredPickItem></Primitive>
  <Primitive field="Sex" text="female"><StructuredPickItem><PickValue name="Code">F</PickValue>
    </StructuredPickItem></Primitive>
  <Primitive field="Sex"><StructuredPickItem><PickValue name="Code">?</PickValue>
    </StructuredPickItem></Primitive>
  <Primitive><StructuredPickItem><PickValue name="Code">F</PickValue>
    </StructuredPickItem></Primitive>
  <Primitive field="Sex"><StructuredPickItem/></Primitive></r>"""

_IRREGULAR_XML = """<StoredReport ID="M" creationDate="2024-02-30T10:00:00Z"
    updatedDate="2024-03-01T00:30:00+01:00">
  <DefaultPoleReportData><List/><ExportedDocument><Document><DocumentBody/><DocumentBody>
    <CompoundRecord hidden="1" highlight="TRUE" content="Incomplete"><SimpleList><Odd/></SimpleList>
      <Primitive><StructuredPickItem/></Primitive><Section><List/><List/></Section><Section/>
      <Attachment><UserDetails><Primitive>x</Primitive></UserDetails></Attachment>
    </CompoundRecord><CompoundRecord><Section/></CompoundRecord>
  </DocumentBody></Document></ExportedDocument><ExportedDocument/></DefaultPoleReportData>
  <UserDetails><SimpleRecord/></UserDetails></StoredReport>"""

WELL_FORMED = [
    TWO_PEOPLE_XML,
    _PICK_LIST_XML,
    _IRREGULAR_XML,
    '<r ID="" creationDate="2024-06-30T23:00:00" updatedDate="2024-06-30T24:00:00Z"/>',
    '<Primitive creationDate="2024-06-30 23:00:00" updatedDate="2024-06-30T01:00:00.5Z">'
    "x</Primitive>",
    '<r xmlns="urn:a/b" xmlns:q="urn:q" q:ID="1"><Primitive>x</Primitive></r>',
    '<r><Primitive text="">x</Primitive><Primitive text=" a ">x</Primitive></r>',
    "<r><Primitive>&#10;&#9;a&#160;</Primitive><Primitive>a<!-- c -->b<KCXML/>c</Primitive></r>",
    "<r><Primitive><Primitive>x</Primitive><List/></Primitive>"
    "<Primitive><![CDATA[<x>]]></Primitive></r>",
    '<!DOCTYPE r [<!ENTITY e "é😀">]><r><Primitive>&e;</Primitive></r>',
    '<?xml version="1.0" encoding="ISO-8859-1"?><r><Primitive>é</Primitive></r>',
    "<r><List/><w><List/><List><List/><List/></List></w><List/><List field=''/></r>",
    f"<UserDetails>{'<w>' * 1500}<Primitive>deep</Primitive>{'</w>' * 1500}</UserDetails>",
    report("R1", person_xml(Forename="Ann"), IncidentDate="2024-07-01", StormURN="9"),
    report("R1", section_xml("Location", Town="Aville"), StormURN="10"),
    report("R2", section_xml("VAQuestions", Other=""), IncidentDate=""),
]
MALFORMED = [
    None,
    "",
    "<a>",
    "<a><b></a>",
    "<a/><b/>",
    "<a>x & y</a>",
    "<a>&nbsp;</a>",
    "<q:a/>",
    '<!DOCTYPE a [<!ENTITY e SYSTEM "absent.txt">]><a>&e;</a>',
    '<!DOCTYPE a SYSTEM "absent.dtd"><a>&e;</a>',
    '<?xml version="1.0" encoding="nope"?><a/>',
]
OTHER_ENCODINGS = [
    '<?xml version="1.0" encoding="UTF-16"?><r><Primitive>é</Primitive></r>'.encode(
        "utf-16"
    ),
    '<?xml version="1.0" encoding="windows-1252"?><r><Primitive>€</Primitive></r>'.encode(
        "cp1252"
    ),
    "<r><Primitive>é</Primitive></r>".encode("utf-8-sig"),
    "<r><Primitive>é</Primitive></r>".encode("latin-1"),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in schemas.TABLE_SCHEMAS.items()},
    "va_forms": pa.schema(
        {"record_key": "string", "payload": "string", "submitted_at": _TIMESTAMP_TYPE}
    ),
    "vc_forms": to_arrow_schema(schemas.FORM_SCHEMA),
    "encoded_forms": pa.schema(
        dict.fromkeys(["record_key", "source_table", "transport", "payload"], "string")
    ),
    "upload_files": pa.schema(
        {"file_name": "string", "content": "binary", "modified_at": _TIMESTAMP_TYPE}
    ),
    "load_runs": pa.schema({"run_id": "string", "started_at": _TIMESTAMP_TYPE}),
    "structure_baseline": to_arrow_schema(schemas.BASELINE_SCHEMA),
    "field_map": to_arrow_schema(schemas.FIELD_MAP_SCHEMA),
    "pick_lists": to_arrow_schema(schemas.PICK_LIST_SCHEMA),
}


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts or from tuples in column order."""
    schema = ARROW_SCHEMAS[name]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_data_folder(folder, tables):
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_payload_df(spark, rows):
    """Build a ``va`` payload DataFrame from ``(key, xml)`` or ``(key, xml, day_offset)`` tuples."""
    data = [
        ("va", key, xml, JULY_TIMESTAMP + timedelta(*day) if day else None)
        for key, xml, *day in rows
    ]
    string_columns = ["source_table", "source_record_key", "payload"]
    schema = pa.schema(
        {**dict.fromkeys(string_columns, "string"), "submitted_at": _TIMESTAMP_TYPE}
    )
    return spark.createDataFrame(pa.table(list(zip(*data)), schema))


_SAMPLE_DATES = [
    "2024-02-29",
    "2024-03-01",
    "2024-05-29",
    "2024-05-30",
    "2021-02-28",
    "2024-02-30",
]
_YES_NO = ["Yes", "No", "yes", "Not known", ""]
_FIELD_VALUES = {
    "IncidentDate": [*_SAMPLE_DATES, "", "2024-01-05\n", "0000-01-01"],
    "IncidentForce": ["North", "north", ""],
    "StormURN": ["9", "10", "007"],
    "ConnectPersonGroupRef": ["", " p1", *[f"p{i}" for i in range(40)], *["p1"] * 15],
    "Forename": ["Ann", "Zed", "", "ｚ", "😀"],
    "Surname": ["Young", "young", "", 'a"<&>\t\r\n'],
    "DateOfBirth": [
        "2004-02-29",
        "2014-03-01",
        "1984-05-30",
        "0001-01-01",
        "2030-01-01",
        "1/2/03",
    ],
    "Sex": ["Female", "FEMALE"],
    "Involvement": ["Subject", "Subject", "Reporter", "subject"],
    "Postcode": ["ab1 2cd", "AB12CD", " ", "é1", "É1"],
    "PremisesNumber": ["1 a", "1A", "-3", "2.50", "٣"],
    "Town": ["Aville", "true"],
    "SelfHarm": _YES_NO,
    "SociallyIsolated": _YES_NO,
    "MoreVulnerable": _YES_NO,
    None: ["", *[f"d{i}" for i in range(90)]],
}


def _generate_messy_core_tables(choice):
    """Generate core tables that satisfy only the key constraints.

    Parent references may be cyclic or dangling, and lineage may vary within a load.
    """
    records, leaves = [], []
    sections = ["Person"] * 3 + [
        "Details",
        "Location",
        "VAQuestions",
        "mergedReportIDs",
        "",
        None,
    ]
    paths = "StoredReport StoredReport/Odd/List X/UserDetails/Y {urn:a/b}r/List/Z a//b/".split()

    def make_lineage():
        return {
            "doc_id": f"d{choice([0] * 25 + list(range(70)))}",
            "source_table": choice(["va", "va", "vc", "vc", "other"]),
            "source_record_key": choice([None, "", "k1", "k2", "k3"]),
            "run_id": choice(["r1", "r2", "r3", "r4"]),
            "content_hash": choice(["h1", "h1", "h2", f"h{choice(range(90))}"]),
            "ingest_ts": JULY_TIMESTAMP
            - timedelta(days=choice([1, 1, 2, 31, 92, 123])),
        }

    for load_index in range(160):
        base_lineage = make_lineage()
        node_seqs = [
            *range(1, choice(range(2, 9))),
            *choice([[], [], [0, -5], [5000, 9000, 2**40]]),
        ]

        def make_row(**columns):
            ids = {
                "doc_key": f"k{load_index:03}",
                "record_id": f"i{choice(range(500))}",
            }
            return (
                choice([base_lineage] * 30 + [make_lineage()])
                | ids
                | {"path": choice(paths)}
                | columns
            )

        for index, seq in enumerate(node_seqs if load_index % 20 else []):
            valid_parent = choice(node_seqs[:index] or [None])
            records.append(
                make_row(
                    node_seq=seq,
                    parent_node_seq=choice(
                        [valid_parent] * 9
                        + [None, 77, choice(node_seqs), choice(node_seqs)]
                    ),
                    parent_record_id=choice(
                        [None, f"i{choice(range(500))}", f"i{choice(range(500))}"]
                    ),
                    tag=choice(["CompoundRecord"] * 4 + ["SimpleRecord", "{urn:a/b}r"]),
                    field=choice(sections),
                    record_type=choice([None, None, "T&"]),
                    sibling_index=1,
                )
            )
        for seq in [*range(choice([0, 9, 40, 70])), *choice([[], [], [-1, 2**40]])]:
            field = choice(list(_FIELD_VALUES))
            answer = {
                "field": field,
                "value": choice(_FIELD_VALUES[field]),
                "kind": choice([None, "K"]),
            }
            leaves.append(
                make_row(node_seq=choice([*node_seqs * 9, 78]), leaf_seq=seq, **answer)
            )

    records.append(records[-1] | {"doc_key": "stopped", "run_id": "r5"})
    for age_days, field in ((123, "Phone"), (92, "Gap"), (31, "Mobile"), (1, "Gap")):
        overrides = {
            "doc_key": f"aged{age_days}",
            "ingest_ts": JULY_TIMESTAMP - timedelta(days=age_days),
        }
        leaves.append(leaves[0] | overrides | {"field": field, "value": "0123"})
    return records + records[::7], leaves + leaves[::11]


def generate_messy_tables(seed=1):
    """Generate all tables with edge-case rows that satisfy key and nullability constraints."""
    choice = random.Random(seed).choice
    records, leaves = _generate_messy_core_tables(choice)
    keys = [None, "", "None", "k1", "k2", "k3", "k4", "k|é"]
    timestamps = [
        None,
        *[JULY_TIMESTAMP + timedelta(days=day) for day in (0, 0, 12, 25)],
    ]
    text_payloads = WELL_FORMED + MALFORMED
    binary_payloads = [
        text and text.encode() for text in text_payloads if text != ""
    ] + [b"", *OTHER_ENCODINGS]

    def make_form_rows(payloads):
        rows = [(choice(keys), payload, choice(timestamps)) for payload in payloads * 2]
        return [*rows, *rows[::5], ("only-bad", None, JULY_TIMESTAMP)]

    base64_xml = base64.encodebytes(TWO_PEOPLE_XML.encode()).decode()
    transport_cases = [
        ("plain", TWO_PEOPLE_XML),
        ("escaped", escape(TWO_PEOPLE_XML, {'"': "&quot;"})),
        ("escaped", "&lt;a b=&apos;&amp;lt;&apos;/&gt;"),
        *[
            ("base64", text)
            for text in (
                base64_xml,
                base64_xml[1:],
                "",
                "PGEvPg",
                "PGEv Pg==",
                "P=Ev",
                "====",
            )
        ],
        *[(transport, "<a/>") for transport in (None, "PLAIN")],
        *[(transport, None) for transport in ("plain", "escaped", "base64")],
    ]
    file_names = ["a b%20+.xml", "_x.xml", "_y=1.xml", "[z]{1}*.xml", "é 10:30.xml"]
    file_names += [".h.xml", "A.XML", "b.txt"]
    return {
        "va_forms": make_form_rows(text_payloads),
        "vc_forms": make_form_rows(binary_payloads),
        "encoded_forms": [(choice(keys), "va", *case) for case in transport_cases],
        "upload_files": [
            (name, TWO_PEOPLE_XML.encode(), JULY_TIMESTAMP) for name in file_names
        ]
        + [
            (f"{i}.xml", data or b"", JULY_TIMESTAMP - timedelta(days=40 * i))
            for i, data in enumerate(binary_payloads)
        ],
        "xml_record": records,
        "xml_attribute": leaves,
        "xml_parse_error": [
            (
                choice(["r1", "r2", "r6"]),
                choice(["va", "vc", "other"]),
                choice([*keys, "only-bad", "gone"]),
                choice(["bad: 1: 2", "bad", "Bad : 3", ":"]),
                JULY_TIMESTAMP - timedelta(days=choice([1, 2, 8, 15, 150, 150])),
            )
            for _ in range(70)
        ],
        "load_runs": [
            (run_id, JULY_TIMESTAMP) for run_id in ("r1", "r5", "r6", "idle")
        ],
        "structure_baseline": known_baseline_rows(),
        "field_map": [
            ("born", "Person", 1, "DateOfBirth", "date", True),
            ("sex", "Person", 1, "Sex", "pick", False),
            ("Sex", "Person", 0, "Sex", "pick", True),
            ("doc_id", "Person", 1, "Surname", "text", True),
            ("too.`deep`", "Person", 2, "Surname", "text", True),
            ("number", "Location", 0, "PremisesNumber", "integer", False),
            ("town", "Location", 0, "Town", "pick", False),
            ("unreachable", "Details", -1, "Town", "text", True),
            ("nameless", "", 1, "Town", "other", True),
            ("absent", "../Absent", 0, "Town", "text", True),
        ],
        "pick_lists": [
            ("Sex", "F", "Female"),
            ("Sex", "W", "Female"),
            ("SelfHarm", "Y", "Yes"),
        ],
    }
