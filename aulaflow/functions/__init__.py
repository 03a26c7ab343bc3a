"""Column functions shared by the reports: local time, labels and text."""
