"""Task-node expressions: tree position and payload state.

A task node lies exactly three non-empty levels below a root
(``/<root>/<group>/<task>/<slot>``).  Its payload is JSON; the node is
*handled* when the payload is an object whose ``is_handle`` member is the number
1 (``1`` or ``1.0``) or ``true``, *pending* when it is an object with any other
``is_handle`` value (``0``, ``2``, ``"1"``, ``false``, ``null``), and *invalid*
otherwise (null, unparsable, not an object, no such member; names are
case-sensitive).  Parsing uses Spark's VARIANT type, so the JSON is read once,
on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logflow.functions.json_text import whole_json

HANDLED = "handled"
PENDING = "pending"
INVALID = "invalid"

FLAG = "is_handle"
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def normalize_root(root: str) -> str:
    """``jobs``, ``/jobs`` and ``/jobs/`` all name the root ``/jobs``."""
    return "/" + root.strip("/")


def segments_below(path: Column, root: str) -> Column:
    """Path segments below ``root`` as an array, or null when the path is not under it."""
    prefix = normalize_root(root) + "/"
    rest = F.substr(path, F.lit(len(prefix) + 1))
    return F.when(path.startswith(prefix), F.split(rest, "/", -1))


def is_task_node(path: Column, root: str, depth: int = 3) -> Column:
    """True for paths exactly ``depth`` non-empty segments below ``root``."""
    segs = segments_below(path, root)
    return F.coalesce(
        (F.size(segs) == depth) & ~F.array_contains(segs, F.lit("")), F.lit(False)
    )


def flag_of(payload: Column) -> Column:
    """The ``is_handle`` member as VARIANT (a JSON null stays a VARIANT null), or SQL null."""
    return F.try_variant_get(F.try_parse_json(whole_json(payload)), f"$.{FLAG}", "variant")


def payload_state(payload: Column) -> Column:
    """``handled``, ``pending`` or ``invalid`` for a payload text."""
    flag = flag_of(payload)
    kind = F.schema_of_variant(flag)
    as_number = F.try_variant_get(flag, "$", "double")
    as_bool = F.try_variant_get(flag, "$", "boolean")
    numeric = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    handled = (numeric & (as_number == F.lit(1.0))) | ((kind == "BOOLEAN") & as_bool)
    return (
        F.when(flag.isNull(), F.lit(INVALID))
        .when(F.coalesce(handled, F.lit(False)), F.lit(HANDLED))
        .otherwise(F.lit(PENDING))
    )


def payload_problem(payload: Column) -> Column:
    """Why a payload is invalid: null_payload, not_json, not_object or no_flag (null when valid)."""
    parsed = F.try_parse_json(whole_json(payload))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(F.try_variant_get(parsed, f"$.{FLAG}", "variant").isNull(), F.lit("no_flag"))
    )


def mark_handled_payload(payload: Column) -> Column:
    """The payload object with ``is_handle`` set to 1 and every other member kept."""
    members = F.from_json(payload, "map<string,variant>")
    others = F.map_filter(members, lambda k, v: k != F.lit(FLAG))
    flag = F.create_map(F.lit(FLAG), F.parse_json(F.lit("1")))
    return F.to_json(F.map_concat(others, flag))
