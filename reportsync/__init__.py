"""Turn periodic report exports into clean, up-to-date tables with PySpark."""

from reportsync.periods import Period
from reportsync.session import build_session
from reportsync.sources.exports import ExportArchive
from reportsync.sources.inputs import Inputs
from reportsync.sources.records import RecordTable
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import ReportSpec, Routing

__all__ = [
    "ExportArchive",
    "Inputs",
    "Period",
    "RecordTable",
    "ReportSpec",
    "Routing",
    "Warehouse",
    "build_session",
]
