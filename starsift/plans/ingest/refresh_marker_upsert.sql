$stamped_marker
