WITH active AS ($active_sites) FROM ($static_timeline)
