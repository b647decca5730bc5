SELECT * FROM $listing(profitable_small_cells) WHERE list_position <= 25
