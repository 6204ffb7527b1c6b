WITH active AS ($active_sites) FROM ($interactive_markers)
