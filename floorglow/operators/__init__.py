"""DataFrame-to-DataFrame transforms. Site, day and metric are key columns, so one run processes all of them."""
