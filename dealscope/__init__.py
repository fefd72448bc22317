"""Spark jobs for real-estate due diligence over saved web pages and workbook cells.

The package turns a capture log of saved pages (``snapshots``), a deal register
(``deals``) and spreadsheet cells (``cells``) into market reports, vendor
directories, nearby-amenity lists and comparable distances for a whole
portfolio at once.  Every job is a composition of DataFrame operations; Python
runs on the executors only to read markup and workbook bytes into rows.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
