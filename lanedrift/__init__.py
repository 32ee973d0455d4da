"""Lane drift reconciliation on Spark.

Finds heroes of a ten-player team battle game whose observed lanes differ from
the lanes declared in configuration sheets, and publishes the explained
differences as tables, CSV exports and text digests.
"""

from lanedrift.spec import DEFAULT_SPEC, AuditSpec

__all__ = ["AuditSpec", "DEFAULT_SPEC"]
