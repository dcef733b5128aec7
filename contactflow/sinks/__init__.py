"""Writers for the export's text, JSON Lines and CSV outputs."""
