SELECT h3_index, market_id, block_id, fold FROM $folded_cells
