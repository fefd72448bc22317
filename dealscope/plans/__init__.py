"""End-to-end jobs: demographics, vendors, nearby places, comparables and workbook layout."""
