"""Parse YAML documents stored in a string column."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

try:
    import yaml
except ImportError:
    yaml = None

_NULL_TAG = "tag:yaml.org,2002:null"


def parse_yaml_mapping(text: Column | str) -> Column:
    """Parse a YAML mapping into a ``map<string, string>``, or null if the text is invalid or not a mapping.

    Scalars stay as strings, so an ID such as ``00123`` is preserved and casting is left to Spark.
    Keys nested one level deep are flattened to ``outer.inner``, and a list of scalars becomes a JSON array.
    """
    if yaml is None:
        raise ImportError("Reading a folder-based run store needs PyYAML.")

    @arrow_udf("map<string, string>")
    def parse(documents: pa.Array) -> pa.Array:
        mappings = [
            _entries(document) if document else None
            for document in documents.to_pylist()
        ]
        return pa.array(mappings, pa.map_(pa.string(), pa.string()))

    return parse(text)


def _entries(text: str) -> dict[str, str | None] | None:
    try:
        root = yaml.compose(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    except (yaml.YAMLError, RecursionError):
        return None
    if not isinstance(root, yaml.MappingNode):
        return None
    entries = {}
    for key, node in _children(root).items():
        entries[key] = _scalar_text(node)
        entries.update(
            {
                f"{key}.{child_key}": _scalar_text(child)
                for child_key, child in _children(node).items()
            }
        )
    return entries


def _children(node: "yaml.Node") -> dict[str, "yaml.Node"]:
    pairs = node.value if isinstance(node, yaml.MappingNode) else ()
    return {
        key.value: value for key, value in pairs if isinstance(key, yaml.ScalarNode)
    }


def _scalar_text(node: "yaml.Node") -> str | None:
    if isinstance(node, yaml.SequenceNode):
        return json.dumps(
            [
                _scalar_text(item)
                for item in node.value
                if isinstance(item, yaml.ScalarNode)
            ]
        )
    return (
        node.value
        if isinstance(node, yaml.ScalarNode) and node.tag != _NULL_TAG
        else None
    )
