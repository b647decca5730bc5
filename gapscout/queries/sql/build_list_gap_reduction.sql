SELECT * FROM $ranked(priced_gap_reductions)
