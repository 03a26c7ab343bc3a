"""Writers: report CSV files, per-audience bundles and versioned state."""
