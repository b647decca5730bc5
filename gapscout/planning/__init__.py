"""Build planning from model scores: scenarios, the ranked build list and views for planners."""
