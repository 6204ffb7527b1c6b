(city NOT IN ('', 'Unknown City') AND state NOT IN ('', 'Unknown State') AND country <> '')
