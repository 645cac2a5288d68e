"""Graph operators: degrees, rankings, searches, numbering and sketches."""
