SELECT table_name, id, {values}, patches FROM patch_merged WHERE versions > patches
