"""Analysis of case counts against country attributes."""
