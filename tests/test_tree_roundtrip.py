"""The class tree XML export read back by the tree XML scan gives the same nodes."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from datetime import datetime, timezone

from conftest import write_tables
from grimoire.plans import classes, crawl


def test_tree_xml_round_trip(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01")
    lines = classes.class_tree_xml_export(spark, src).collect()
    docs = {}
    for r in sorted(lines, key=lambda r: (r.chronicle, r.line_no)):
        docs.setdefault(r.chronicle, []).append(r.line)
    files = []
    for chronicle, text in docs.items():
        body = "\n".join(text)
        ET.fromstring(body.split("\n", 1)[1])  # well-formed
        files.append((f"trees/races_details_{chronicle}.xml", datetime(2026, 1, 1, tzinfo=timezone.utc), body))
    folder = write_tables(spark, str(tmp_path), crawl_files=(files, "path string, modified_at timestamp, content string"))
    cols = ["chronicle", "node_id", "parent_id", "kind", "name", "link", "icon", "depth"]
    back = crawl.class_tree_xml_scan(spark, folder).select(*cols).collect()
    nodes = classes.class_tree_nodes(spark, src).select(*cols).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, nodes), key=repr)
