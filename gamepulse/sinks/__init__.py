"""Writers for report tables: JSON records and quoted CSV."""
