"""Build the star schema from raw sheets: cleaning rules, dimensions, facts, rollups and audit."""
