"""snaptrail: snapshot-based change data capture on Spark.

Successive full extracts of keyed tables are cleaned, the outgoing state is
archived in a schema-tolerant history, the current table is replaced, and an
audit log of changed cells, new rows and deleted rows is appended. The same
DataFrame operators answer timeline, point-in-time and quality questions over
the stored tables.
"""

from .entities import ENTITIES
from .spec import EntitySpec

__all__ = ["ENTITIES", "EntitySpec"]
