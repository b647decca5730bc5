SELECT * FROM $listing(build_list_job) WHERE list_position <= 100
