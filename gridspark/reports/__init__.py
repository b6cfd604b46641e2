"""Report execution: batch refresh of saved cells and ordered execution of dependent cells."""
