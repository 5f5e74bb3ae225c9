"""The dashboard: slicers, measures, and one dataset per visual."""
