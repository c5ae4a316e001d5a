"""Revenue, sales and conversion reports."""
