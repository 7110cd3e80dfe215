SELECT * FROM rail_ridership WHERE period IN ('AM Peak', 'PM Peak')
